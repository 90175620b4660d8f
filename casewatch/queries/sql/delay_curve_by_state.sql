WITH own AS (
    SELECT notifying_uf AS uf, dias, avg((delay <= dias)::INT) AS f, count(*) AS n_base
    FROM cases, lags WHERE mature AND notifying_uf IS NOT NULL GROUP BY ALL
)
SELECT own.*, curve.f AS f_national, own.n_base < 1000 AS unstable FROM own JOIN curve USING (dias)
