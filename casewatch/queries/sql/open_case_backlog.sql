SELECT
    uf,
    epi_week,
    count(*) FILTER (notified BETWEEN sunday AND sunday + 6) AS n_opened,
    count(*) FILTER (closing BETWEEN sunday AND sunday + 6) AS n_closed,
    count(*) FILTER (notified <= sunday + 6 AND (closing <= sunday + 6) IS NOT TRUE) AS n_open,
    count(*) FILTER (sunday + 6 - notified > 60 AND (closing <= sunday + 6) IS NOT TRUE) AS n_overdue
FROM states CROSS JOIN study_weeks
LEFT JOIN (FROM cases WHERE notified IS NOT NULL AND (closing < notified) IS NOT TRUE) ON notifying_uf = uf
GROUP BY uf, epi_week
