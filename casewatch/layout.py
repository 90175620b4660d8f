"""Schema of the notification form and its yearly files: file names, columns and code lists."""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

# Yearly files are named <prefix><two-digit year>.csv, and their archives add ".zip".
FILE_PREFIX = "CHIKBR"
FILE_SUFFIX = ".csv"
EXPECTED_YEARS = (2021, 2022, 2023, 2024, 2025, 2026)

# The published columns, in output order. They are uppercase in file headers.
TIME_COLUMNS = ("nu_ano", "dt_notific", "sem_not", "dt_sin_pri", "sem_pri", "dt_digita")
LOCATION_COLUMNS = ("sg_uf_not", "id_municip", "sg_uf", "id_mn_resi")
DEMOGRAPHIC_COLUMNS = ("nu_idade_n", "cs_sexo", "cs_gestant", "cs_raca")
OUTCOME_COLUMNS = (
    "classi_fin",
    "criterio",
    "evolucao",
    "dt_obito",
    "dt_encerra",
    "hospitaliz",
    "dt_invest",
)
LAB_TESTS = ("res_chiks1", "res_chiks2", "resul_prnt", "resul_soro", "resul_pcr_")
SYMPTOMS = (
    "febre",
    "mialgia",
    "cefaleia",
    "artralgia",
    "artrite",
    "exantema",
    "dor_retro",
    "nausea",
    "vomito",
    "conjuntvit",
)
COMORBIDITIES = (
    "hipertensa",
    "diabetes",
    "renal",
    "auto_imune",
    "hepatopat",
    "acido_pept",
    "hematolog",
)
LISTED_COLUMNS = (
    TIME_COLUMNS
    + LOCATION_COLUMNS
    + DEMOGRAPHIC_COLUMNS
    + OUTCOME_COLUMNS
    + LAB_TESTS
    + SYMPTOMS
    + COMORBIDITIES
)

# Health unit, birth year and free-text notes: stored in the national table, never published.
UNLISTED_COLUMNS = ("id_unidade", "ano_nasc", "ds_obs")
FORM_COLUMNS = LISTED_COLUMNS + UNLISTED_COLUMNS

# A file missing any of these is unusable. The first missing column, in this order, is reported.
REQUIRED_COLUMNS = ("id_municip", "id_mn_resi", "sem_pri", "nu_ano")

# Maps each case milestone to the string column containing its date.
DATE_COLUMNS = {
    "notified": "dt_notific",
    "onset": "dt_sin_pri",
    "entry": "dt_digita",
    "death": "dt_obito",
    "closing": "dt_encerra",
    "investigation": "dt_invest",
}

# Null placeholders that spreadsheets and data tools write to exported files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Form codes used by the indicators.
YES, NO, UNKNOWN = "1", "2", "9"
CONFIRMED = "13"
DISCARDED = "5"
INCONCLUSIVE = "8"
LAB_CRITERION = "1"
DIED_OF_DISEASE = "2"
DEATH_OUTCOMES = ("2", "3", "4")
TRIMESTERS = {"first": "1", "second": "2", "third": "3", "unknown_trimester": "4"}

# Allowed values for each coded column.
CODE_LISTS = {
    "cs_sexo": ("F", "M", "I"),
    "cs_gestant": ("1", "2", "3", "4", "5", "6", "9"),
    "cs_raca": ("1", "2", "3", "4", "5", "9"),
    "classi_fin": (CONFIRMED, DISCARDED, INCONCLUSIVE),
    "criterio": ("1", "2", "3"),
    "evolucao": ("1", "2", "3", "4", "9"),
    "hospitaliz": (YES, NO, UNKNOWN),
    **dict.fromkeys(LAB_TESTS, ("1", "2", "3", "4")),
    **dict.fromkeys(SYMPTOMS + COMORBIDITIES, (YES, NO, UNKNOWN)),
}


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable strings, which preserves leading zeros in codes."""
    return StructType([StructField(name, StringType()) for name in columns])


CASE_SCHEMA = build_string_schema(("src_file", *FORM_COLUMNS))
