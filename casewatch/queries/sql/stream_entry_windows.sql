SELECT notifying_uf AS uf, entry + range::INT AS window_end, count(*) AS n_entered,
       count(*) FILTER (timed) AS n_timed, avg(delay) FILTER (timed) AS mean_delay
FROM cases, range(7) WHERE notifying_uf IS NOT NULL AND entry IS NOT NULL GROUP BY ALL
