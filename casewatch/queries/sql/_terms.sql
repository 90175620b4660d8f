-- The vocabulary that the statements in this folder share.
WITH constants AS (
    SELECT
        ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
         '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing_tokens,
        ['ID_MUNICIP', 'ID_MN_RESI', 'SEM_PRI', 'NU_ANO'] AS required_names,
        ['res_chiks1', 'res_chiks2', 'resul_prnt', 'resul_soro', 'resul_pcr_'] AS lab_tests,
        ['febre', 'mialgia', 'cefaleia', 'artralgia', 'artrite', 'exantema', 'dor_retro', 'nausea', 'vomito',
         'conjuntvit'] AS symptoms,
        ['hipertensa', 'diabetes', 'renal', 'auto_imune', 'hepatopat', 'acido_pept', 'hematolog'] AS comorbidities,
        ['nu_ano', 'dt_notific', 'sem_not', 'dt_sin_pri', 'sem_pri', 'dt_digita', 'sg_uf_not', 'id_municip', 'sg_uf',
         'id_mn_resi', 'nu_idade_n', 'cs_sexo', 'cs_gestant', 'cs_raca', 'classi_fin', 'criterio', 'evolucao',
         'dt_obito', 'dt_encerra', 'hospitaliz', 'dt_invest'] || lab_tests || symptoms || comorbidities AS listed
),
missing AS (SELECT unnest(missing_tokens) AS token FROM constants),
lags AS (SELECT range AS dias FROM range(201)),
-- Every valid date, with the only text that names it.
valid_days AS (
    SELECT DATE '1677-09-22' + range::INT AS day, day::VARCHAR AS text
    FROM range(DATE '2262-04-11' - DATE '1677-09-22' + 1)
),
-- Epi weeks, numbered by counting the Wednesdays of each year.
all_weeks AS (
    SELECT
        wednesday - 3 AS sunday,
        year(wednesday)::INT AS epi_year,
        (row_number() OVER (PARTITION BY year(wednesday) ORDER BY wednesday))::INT AS week_no,
        printf('%d%02d', epi_year, week_no) AS epi_week
    FROM (SELECT DATE '1677-01-06' + 7 * range::INT AS wednesday FROM range(30550))
),
valid_weeks AS (SELECT * FROM all_weeks WHERE epi_year BETWEEN 1678 AND 2261),
latest AS (SELECT max(day) AS snapshot FROM notifications JOIN valid_days ON text = dt_digita),
study_weeks AS (SELECT valid_weeks.* FROM valid_weeks, latest WHERE epi_year >= 2021 AND sunday <= snapshot),
month_ends AS (SELECT day AS as_of FROM valid_days WHERE day = last_day(day)),
blanked AS (
    SELECT src_file, IF(list_contains((SELECT missing_tokens FROM constants), COLUMNS(* EXCLUDE src_file)),
                        NULL, COLUMNS(* EXCLUDE src_file))
    FROM notifications
),
blanked_refresh AS (
    SELECT src_file, IF(list_contains((SELECT missing_tokens FROM constants), COLUMNS(* EXCLUDE src_file)),
                        NULL, COLUMNS(* EXCLUDE src_file))
    FROM notifications_refresh
),
-- The case table before and after the new download replaces its files.
versions AS (
    SELECT 'old' AS version, * FROM blanked
    UNION ALL SELECT 'new', * FROM blanked_refresh
    UNION ALL SELECT 'new', * FROM blanked WHERE src_file NOT IN (SELECT src_file FROM notifications_refresh)
),
dated AS (
    SELECT
        *,
        IF(dt_sin_pri IN (SELECT text FROM valid_days), dt_sin_pri, NULL)::DATE AS onset,
        IF(dt_notific IN (SELECT text FROM valid_days), dt_notific, NULL)::DATE AS notified,
        IF(dt_digita IN (SELECT text FROM valid_days), dt_digita, NULL)::DATE AS entry,
        IF(dt_encerra IN (SELECT text FROM valid_days), dt_encerra, NULL)::DATE AS closing
    FROM blanked
),
cases AS (
    SELECT
        dated.*,
        snapshot,
        entry - onset AS delay,
        delay BETWEEN 0 AND 200 AS timed,
        timed AND snapshot - onset >= 120 AS mature,
        classi_fin IS DISTINCT FROM '5' AS probable,
        CASE
            WHEN regexp_full_match(nu_idade_n, '[123][0-9]{3}') THEN 0
            WHEN regexp_full_match(nu_idade_n, '4(0[0-9]{2}|1[01][0-9]|120)') THEN TRY_CAST(nu_idade_n[2:] AS INT)
        END AS age,
        notifying_member.cod6 IS NOT NULL AS notified_inside,
        home_member.cod6 IS NOT NULL AS lives_inside,
        notified_inside OR lives_inside AS regional,
        notifying.uf AS notifying_uf,
        home.uf AS home_uf,
        study_weeks.epi_week AS study_week,
        study_weeks.epi_year AS study_year
    FROM dated
    CROSS JOIN latest
    LEFT JOIN region_members notifying_member ON notifying_member.cod6 = id_municip
    LEFT JOIN region_members home_member ON home_member.cod6 = id_mn_resi
    LEFT JOIN municipal_population notifying ON notifying.cod6 = id_municip
    LEFT JOIN municipal_population home ON home.cod6 = id_mn_resi
    LEFT JOIN study_weeks ON study_weeks.epi_week = sem_pri
),
mature_delays AS (SELECT delay, count(*) AS n FROM cases WHERE mature GROUP BY delay),
curve AS (
    SELECT dias, sum(IF(delay <= dias, n, 0))::BIGINT AS n_entered, sum(n)::BIGINT AS n_base, n_entered / n_base AS f
    FROM lags, mature_delays
    GROUP BY dias
),
states AS (SELECT DISTINCT uf FROM municipal_population),
-- Probable cases of every municipality in every study week.
municipal_weeks AS (
    SELECT cod6, uf, populacao, study_weeks.*, count(src_file) AS n_cases,
           count(IF(evolucao = '2', 1, NULL)) AS n_deaths
    FROM municipal_population
    CROSS JOIN study_weeks
    LEFT JOIN (SELECT * FROM cases WHERE probable) ON id_mn_resi = cod6 AND sem_pri = epi_week
    GROUP BY ALL
),
-- The packed yearly files as lists of records, each a list of unquoted fields.
csv_files AS (
    SELECT
        file_id,
        folder_id,
        file_name,
        records[2:] AS body,
        coalesce(records[1], []) AS header,
        [name FOR name IN required_names IF NOT list_contains(coalesce(records[1], []), name)][1] AS absent_column
    FROM constants, (
        SELECT *, [
            [IF(field[1] = '"', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR record IN regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
        ] AS records
        FROM yearly_files
        WHERE file_name GLOB 'CHIKBR*.csv'
    )
),
csv_cases AS (
    SELECT folder_id, file_name AS src_file, map(listed, [
        IF(list_contains(missing_tokens, value), NULL, value)
        FOR value IN [fields[list_position(header, upper(name))] FOR name IN listed]
    ]) AS form
    FROM constants, (SELECT folder_id, file_name, header, unnest(body) AS fields
                     FROM csv_files WHERE absent_column IS NULL)
),
dated_csv_cases AS (
    SELECT
        csv_cases.*,
        IF(form['dt_sin_pri'] IN (SELECT text FROM valid_days), form['dt_sin_pri'], NULL)::DATE AS onset,
        IF(form['dt_digita'] IN (SELECT text FROM valid_days), form['dt_digita'], NULL)::DATE AS entry,
        (form['id_municip'] IN (SELECT cod6 FROM region_members)
            OR form['id_mn_resi'] IN (SELECT cod6 FROM region_members)) IS TRUE AS regional
    FROM csv_cases
)
