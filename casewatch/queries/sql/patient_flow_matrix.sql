SELECT
    id_mn_resi AS residence,
    id_municip AS notifier,
    count(*) AS n_rows,
    n_rows / sum(count(*)) OVER (PARTITION BY id_mn_resi) AS share_of_residence,
    n_rows / sum(count(*)) OVER (PARTITION BY id_municip) AS share_of_notifier,
    CASE
        WHEN id_mn_resi = id_municip THEN 'local'
        WHEN notified_inside THEN IF(lives_inside, 'within_region', 'into_region')
        ELSE IF(lives_inside, 'out_of_region', 'elsewhere')
    END AS flow_kind
FROM cases WHERE home_uf IS NOT NULL AND notifying_uf IS NOT NULL
GROUP BY id_mn_resi, id_municip, notified_inside, lives_inside
