"""Geographic lookups for a case's two locations: the notifying municipality and the municipality of residence.

`members` lists a region's municipalities by their official seven-digit code, cod7. Case files use
cod6, which omits the check digit. `population` has one row per cod6 for the whole country.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from casewatch.columns import unpivot_rows
from casewatch.errors import DuplicateCodeError
from casewatch.functions.measures import conditional_counts
from casewatch.functions.text import is_digits, normalize_code, present, to_sql_literals
from casewatch.workspace import prepare_lookup

NOTIFIER_COLUMN = "id_municip"
RESIDENCE_COLUMN = "id_mn_resi"
# Regions with up to this many members have their codes inlined in an IN list, which allows predicate pushdown.
MAX_CODES_IN_FILTER = 10_000

# A run checks several tables against the same members, so their codes are collected once and cached.
_member_codes_cache: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def distinct_members(members: DataFrame, *attributes: str) -> DataFrame:
    """Return cod6 and the given attributes, deduplicated by cod6 so that joins cannot duplicate cases.

    If two official codes share their first six digits, the attributes of the lower code are used.
    """
    if not attributes:
        return members.select("cod6").distinct()
    return members.groupBy("cod6").agg(
        *(min_by(name, "cod7").alias(name) for name in attributes)
    )


def distinct_states(population: DataFrame) -> DataFrame:
    """Return the distinct states (`uf`)."""
    return population.select("uf").distinct()


def with_state(
    rows: DataFrame, population: DataFrame, code_column: str, unknown: str | None = None
) -> DataFrame:
    """Add the municipality's state as `uf`. Unmatched rows get the `unknown` label if given, or are dropped."""
    lookup = prepare_lookup(
        population.select("cod6", "uf").withColumnRenamed("cod6", code_column)
    )
    if unknown is None:
        return rows.join(lookup, code_column)
    return rows.join(lookup, code_column, "left").fillna({"uf": unknown})


def with_membership(
    rows: DataFrame, members: DataFrame, code_column: str, flag: str
) -> DataFrame:
    """Add a non-null boolean column `flag` that is true where the code exactly matches a member's cod6."""
    lookup = distinct_members(members).selectExpr(
        f"cod6 AS {code_column}", f"true AS {flag}"
    )
    return rows.join(prepare_lookup(lookup), code_column, "left").withColumn(
        flag, col(flag).isNotNull()
    )


def with_roles(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Add the flags notified_inside, lives_inside and `regional`, which is true if either of the others is.

    Filters on these flags are pushed down to the scan. Regions too large for an IN list use two
    equi-joins instead, because a single join on "notifier or residence" would be a nested loop join.
    """
    roles = {"notified_inside": NOTIFIER_COLUMN, "lives_inside": RESIDENCE_COLUMN}
    if members not in _member_codes_cache:
        _member_codes_cache[members] = [
            code
            for (code,) in members.select("cod6").dropna().take(MAX_CODES_IN_FILTER + 1)
        ]
    flagged = cases
    codes = _member_codes_cache[members]
    for flag, column in roles.items():
        if 0 < len(codes) <= MAX_CODES_IN_FILTER:
            flagged = flagged.withColumn(
                flag,
                expr(
                    f"{column} IS NOT NULL AND {column} IN ({to_sql_literals(codes)})"
                ),
            )
        else:
            flagged = with_membership(flagged, members, column, flag)
    return flagged.withColumn("regional", col("notified_inside") | col("lives_inside"))


def regional_cases(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per case notified in or resident in the region, with its role flags."""
    return with_roles(cases, members).filter("regional")


def each_scope(counts: DataFrame) -> DataFrame:
    """Explode rows by `scope`: 'national' for every row, plus a 'regional' copy where `regional` is true."""
    return counts.withColumn(
        "scope",
        expr("explode(IF(regional, array('national', 'regional'), array('national')))"),
    )


def count_codes_by_role(cases: DataFrame) -> DataFrame:
    """Count how often each non-missing municipality `code` appears as notifier and as residence."""
    role = col("place_role")
    return (
        _explode_roles(cases)
        .filter(present("code").isNotNull())
        .groupBy("code")
        .agg(
            *conditional_counts(
                n_as_notifier=role == "notifier", n_as_residence=role == "residence"
            )
        )
    )


def lenient_matches(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Return raw codes that match a member after normalization, with the number of rows exact matching misses."""
    raw_code_counts = (
        _explode_roles(with_roles(cases, members), "regional")
        .groupBy("place_role", col("code").alias("raw_code"))
        .agg(count("*").alias("n_rows"), count_if(~col("regional")).alias("n_lost"))
    )
    return (
        raw_code_counts.withColumn("cod6", normalize_code(col("raw_code")))
        .join(distinct_members(members), "cod6")
        .selectExpr(
            "place_role",
            "raw_code",
            "cod6",
            "raw_code = cod6 AS exact_match",
            "n_rows",
            "n_lost",
        )
    )


def unknown_codes(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Return codes that match no municipality, with a suggested correction for those only padded or too long."""
    known_codes = population.select("cod6", "nome").toDF(
        "repaired_cod6", "repaired_nome"
    )
    return (
        count_codes_by_role(cases)
        .withColumnRenamed("code", "raw_code")
        .join(population, col("raw_code") == col("cod6"), "left_anti")
        .join(
            known_codes, normalize_code(col("raw_code")) == col("repaired_cod6"), "left"
        )
    )


def require_unique_codes(dimension: DataFrame, source: str) -> None:
    """Raise `DuplicateCodeError` if cod6 is not unique, since case files could not distinguish the municipalities."""
    duplicate = dimension.groupBy("cod6").count().filter("count > 1").first()
    if duplicate:
        raise DuplicateCodeError(
            f"The code {duplicate.cod6} occurs {duplicate['count']} times in the {source}."
        )


def region_dimension(members: DataFrame, population: DataFrame) -> DataFrame:
    """Build the region dimension: each member's cod6, cod7, population and a status reconciling the two sources."""
    require_unique_codes(members, "member list")
    require_unique_codes(population, "population figures")
    attributes = struct("cod7", "nome", "uf")
    population_lookup = population.select(
        "cod6", "populacao", "fonte", attributes.alias("as_counted")
    )
    status = (
        when(
            ~is_digits(col("cod7"), 7) | (substring("cod7", 1, 6) != col("cod6")),
            "bad_code",
        )
        .when(coalesce("populacao", lit(0)) <= 0, "no_population")
        .when(attributes != col("as_counted"), "differs")
        .otherwise("ok")
    )
    return members.join(population_lookup, "cod6", "left").select(
        "cod6", "cod7", "nome", "uf", "populacao", "fonte", status.alias("status")
    )


def _explode_roles(cases: DataFrame, *kept: str) -> DataFrame:
    roles = {
        "notifier": {"code": col(NOTIFIER_COLUMN)},
        "residence": {"code": col(RESIDENCE_COLUMN)},
    }
    return cases.select(*kept, unpivot_rows("place_role", roles))
