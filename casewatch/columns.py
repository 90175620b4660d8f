"""Helpers for validating, adding and cleaning DataFrame columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from casewatch.errors import MissingColumnError
from casewatch.functions.text import nullify_missing_sql
from casewatch.layout import REQUIRED_COLUMNS

# The columns produced by `pack_record` and consumed by `unpack_record`.
PACKED_RECORD_COLUMNS = ("packed", "verbatim")

_SEPARATOR = "'\\u001f'"


def absent_columns(table: DataFrame, expected_columns: Collection[str]) -> list[str]:
    """Return the expected lowercase names that the table lacks, in order, ignoring the case of its column names."""
    existing_columns = {name.lower() for name in table.columns}
    return [name for name in expected_columns if name not in existing_columns]


def require_columns(
    table: DataFrame,
    required: Collection[str] = REQUIRED_COLUMNS,
    source: str = "The table",
) -> None:
    """Raise `MissingColumnError` for the first required column missing from the table."""
    if missing := absent_columns(table, required):
        raise MissingColumnError(f"{source} lacks the required column {missing[0]}.")


def with_optional_columns(
    table: DataFrame, optional_columns: Collection[str]
) -> DataFrame:
    """Add any missing optional columns as null strings."""
    missing = absent_columns(table, optional_columns)
    return (
        table.selectExpr("*", *(f"CAST(NULL AS string) AS {name}" for name in missing))
        if missing
        else table
    )


def blank_missing(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    return table.selectExpr(
        *(
            (
                f"{nullify_missing_sql(f'`{name}`')} AS `{name}`"
                if name in columns
                else f"`{name}`"
            )
            for name in table.columns
        )
    )


def to_record_array(columns: Sequence[str]) -> Column:
    """Combine string columns into a `record` array, replacing missing-value tokens with null.

    Uses `transform` because one expression per column generates a method too large for the JVM to compile.
    """
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    return expr(
        f"transform(array({columns_sql}), value -> {nullify_missing_sql('value')}) AS record"
    )


def pack_record(rows: DataFrame) -> DataFrame:
    """Replace the `record` from `to_record_array` with `PACKED_RECORD_COLUMNS`, a compact, collision-free key.

    A one-digit code takes 16 bytes in an array but two in the delimited string `packed`. A record that would not
    round-trip, because it contains the separator or invalid UTF-8, also keeps its array in `verbatim`.
    """
    can_round_trip = (
        f"is_valid_utf8(packed) AND NOT contains(array_join(record, ''), {_SEPARATOR})"
    )
    return (
        rows.withColumn("packed", expr(f"array_join(record, {_SEPARATOR}, '')"))
        .withColumn("verbatim", expr(f"IF({can_round_trip}, NULL, record)"))
        .drop("record")
    )


def unpack_record(rows: DataFrame) -> DataFrame:
    """Restore the `record` array from the columns produced by `pack_record`."""
    record_sql = f"coalesce(verbatim, transform(split(packed, {_SEPARATOR}), value -> IF(value = '', NULL, value)))"
    return rows.withColumn("record", expr(record_sql)).drop(*PACKED_RECORD_COLUMNS)


def record_field_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that expand `to_record_array(columns)` back into named columns."""
    return [f"record[{index}] AS `{name}`" for index, name in enumerate(columns)]


def with_columns_evaluated_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    Catalyst inlines a projected expression into every filter that references it. Wrapping the
    expressions in a generator blocks this predicate pushdown.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return table.select("*", inline(array(struct_col)))


def unpivot_rows(label_column: str, rows: dict[str, dict[str, Column]]) -> Column:
    """Return a generator column that unpivots each input row into labelled rows with multiple value columns."""
    return inline(
        array(
            *(
                struct(
                    lit(label).alias(label_column),
                    *(value.alias(field) for field, value in values.items()),
                )
                for label, values in rows.items()
            )
        )
    )
