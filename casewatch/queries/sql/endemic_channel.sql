WITH past AS (SELECT *, max(week_no) OVER (PARTITION BY epi_year) AS weeks_in_year FROM municipal_weeks)
SELECT
    now.cod6,
    now.epi_week,
    now.n_cases,
    quantile_cont(past.n_cases, 0.25) AS q1,
    quantile_cont(past.n_cases, 0.5) AS q2,
    quantile_cont(past.n_cases, 0.75) AS q3,
    CASE
        WHEN q1 IS NULL THEN NULL
        WHEN now.n_cases > q3 THEN 'epidemic'
        WHEN now.n_cases > q2 THEN 'alert'
        WHEN now.n_cases >= q1 THEN 'usual'
        ELSE 'low'
    END AS channel_zone
FROM (FROM municipal_weeks WHERE epi_year = (SELECT max(epi_year) FROM study_weeks)) now
LEFT JOIN past
    ON past.cod6 = now.cod6 AND past.epi_year < now.epi_year AND past.week_no = least(now.week_no, weeks_in_year)
GROUP BY now.cod6, now.epi_week, now.n_cases
