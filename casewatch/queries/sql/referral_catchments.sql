WITH RECURSIVE trips AS (
    SELECT id_mn_resi AS cod6, id_municip, count(*) AS n FROM cases
    WHERE home_uf IS NOT NULL AND notifying_uf IS NOT NULL AND id_mn_resi <> id_municip GROUP BY ALL
),
main AS (SELECT cod6, sum(n) AS n, first(id_municip ORDER BY n DESC, id_municip) AS main_destination
         FROM trips GROUP BY cod6),
links AS (SELECT cod6 AS reached, main_destination AS onward FROM main UNION SELECT main_destination, cod6 FROM main),
reachable AS (
    SELECT cod6, cod6 AS reached FROM municipal_population
    UNION SELECT cod6, onward FROM reachable JOIN links USING (reached)
)
SELECT cod6, coalesce(n, 0)::BIGINT AS n_trips, main_destination, min(reached) AS catchment, count(*) AS catchment_size
FROM reachable LEFT JOIN main USING (cod6) GROUP BY ALL
