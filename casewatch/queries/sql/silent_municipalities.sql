WITH silent AS (
    SELECT cod6, nome FROM region_members
    WHERE NOT EXISTS (FROM notifications WHERE id_municip = cod6)
      AND NOT EXISTS (FROM notifications WHERE id_mn_resi = cod6)
)
SELECT * FROM silent, (SELECT count(*) AS n_silent, string_agg(nome, ', ' ORDER BY nome) AS all_names FROM silent)
