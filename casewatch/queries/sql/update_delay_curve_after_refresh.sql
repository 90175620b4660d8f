WITH delays AS (
    SELECT version, o.day AS onset, e.day - o.day AS delay, max(e.day) OVER (PARTITION BY version) AS snapshot
    FROM versions LEFT JOIN valid_days o ON o.text = dt_sin_pri LEFT JOIN valid_days e ON e.text = dt_digita
),
curves AS (
    SELECT version, dias, avg((delay <= dias)::INT) AS f, count(*) AS n_base, snapshot::VARCHAR AS snapshot
    FROM delays, lags WHERE delay BETWEEN 0 AND 200 AND snapshot - onset >= 120 GROUP BY ALL
)
SELECT later.* EXCLUDE version, earlier.f AS f_before, earlier.n_base AS n_base_before
FROM curves later JOIN curves earlier USING (dias) WHERE later.version = 'new' AND earlier.version = 'old'
