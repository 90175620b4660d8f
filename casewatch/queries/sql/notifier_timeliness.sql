WITH lengths AS (
    SELECT id_municip AS cod6, notified - onset AS onset_to_notification,
           entry - notified AS notification_to_entry, delay AS onset_to_entry
    FROM cases WHERE notifying_uf IS NOT NULL AND onset <= notified AND notified <= entry AND delay <= 200
)
SELECT
    cod6,
    stage,
    count(*) AS n_rows,
    avg(length) AS mean_days,
    list(length ORDER BY length)[(n_rows + 1) // 2]::INT AS median_days,
    list(length ORDER BY length)[(9 * n_rows + 9) // 10]::INT AS p90_days,
    avg((length <= 7)::INT) AS share_within_7
FROM lengths UNPIVOT (length FOR stage IN (onset_to_notification, notification_to_entry, onset_to_entry))
GROUP BY cod6, stage
