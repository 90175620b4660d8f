WITH days AS (SELECT entry AS entry_date, count(*) AS n_entered FROM cases WHERE entry IS NOT NULL GROUP BY entry)
SELECT
    entry_date,
    n_entered,
    (entry_date - lag(entry_date) OVER (ORDER BY entry_date))::INT AS gap_days,
    (SELECT count(*) FROM cases WHERE timed AND entry <= entry_date AND onset + 120 <= entry_date) AS n_base
FROM days
