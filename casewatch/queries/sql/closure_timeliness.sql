SELECT
    notifying_uf AS uf,
    year(notified)::INT AS notified_year,
    count(*) AS n_due,
    count(*) FILTER (closing - notified BETWEEN 0 AND 60) AS n_on_time,
    count(*) FILTER (closing - notified > 60) AS n_late,
    count(*) FILTER (closing < notified) AS n_negative,
    count(*) FILTER (closing IS NULL) AS n_unclosed,
    n_on_time / n_due AS on_time_share
FROM cases WHERE notifying_uf IS NOT NULL AND snapshot - notified >= 60
GROUP BY uf, notified_year
