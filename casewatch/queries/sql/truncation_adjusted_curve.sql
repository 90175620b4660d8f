WITH risk AS (
    SELECT dias, count(*) FILTER (delay = dias) AS n_events,
           count(*) FILTER (delay <= dias AND snapshot - onset >= dias) AS n_at_risk
    FROM lags LEFT JOIN (FROM cases WHERE timed) ON true GROUP BY dias
)
SELECT *, coalesce((SELECT product(1 - later.n_events / later.n_at_risk) FROM risk later
                    WHERE later.dias > risk.dias AND later.n_at_risk > 0), 1) AS f
FROM risk
