WITH active AS (
    SELECT *, lag(notified) OVER (PARTITION BY id_unidade ORDER BY notified) AS previous, notified - previous AS gap
    FROM (SELECT DISTINCT id_unidade, notified, snapshot FROM cases
          WHERE id_unidade IS NOT NULL AND notified <= snapshot)
)
SELECT id_unidade, count(*) AS n_active_days, max(gap)::INT AS longest_gap_days,
       first(previous ORDER BY gap DESC NULLS LAST, previous) AS gap_start, min(snapshot - notified)::INT AS days_silent
FROM active GROUP BY id_unidade
