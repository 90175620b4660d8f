-- The six label columns follow from the listed ones, so comparing the listed ones is enough.
WITH records AS (
    SELECT * EXCLUDE (version, src_file, id_unidade, ano_nasc, ds_obs),
           count(*) FILTER (version = 'old') AS n_old, count(*) FILTER (version = 'new') AS n_new
    FROM versions
    WHERE id_municip IN (SELECT cod6 FROM region_members) OR id_mn_resi IN (SELECT cod6 FROM region_members)
    GROUP BY ALL
)
SELECT
    coalesce(sem_pri[1:4], 'unknown') AS ano_epi,
    sum(n_old)::BIGINT AS n_before,
    sum(greatest(n_old - n_new, 0))::BIGINT AS n_removed,
    sum(greatest(n_new - n_old, 0))::BIGINT AS n_added,
    sum(n_new)::BIGINT AS n_after
FROM records GROUP BY ano_epi
