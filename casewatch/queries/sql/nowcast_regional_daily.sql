SELECT latest.snapshot - dias::INT AS onset_date, dias::INT AS age_days, count(onset) AS n_reported, f,
       n_reported / nullif(f, 0) AS nowcast
FROM curve CROSS JOIN latest
LEFT JOIN (FROM cases WHERE regional AND timed) ON onset = latest.snapshot - dias::INT
GROUP BY onset_date, age_days, f
