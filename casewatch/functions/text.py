"""String helpers for missing values, municipality codes, file names and lists of names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    expr,
    format_string,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    substring,
)

from casewatch.layout import FILE_PREFIX, FILE_SUFFIX, MISSING_TOKENS


def to_sql_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL literals. Parsing a long list is much cheaper than a Py4J call per value."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def string_array(values: Iterable[str]) -> Column:
    """Return a literal array of strings, which may be empty."""
    return expr(f"CAST(array({to_sql_literals(values)}) AS array<string>)")


def nullify_missing_sql(sql_expr: str) -> str:
    """Wrap a SQL expression so that missing-value tokens become null."""
    return f"IF({sql_expr} IN ({to_sql_literals(MISSING_TOKENS)}), NULL, {sql_expr})"


def present(name: str) -> Column:
    """Return the named column with missing-value tokens replaced by null."""
    return expr(nullify_missing_sql(f"`{name}`"))


def is_digits(text: Column, length: int) -> Column:
    """Return whether the string is exactly `length` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{length}}}\z")


def normalize_code(code: Column) -> Column:
    """Normalize a string or numeric municipality code, possibly padded or seven digits long, to six characters."""
    # Spark's `trim` would leave tabs, line breaks and non-breaking spaces.
    stripped = regexp_replace(code.cast("string"), r"(?U)\A\s+|\s+\z", "")
    return substring(stripped, 1, 6)


def in_region(code: Column, member_codes: Iterable[str]) -> Column:
    """Return whether the normalized code is one of the six-digit `member_codes`. A null code returns false."""
    return coalesce(
        array_contains(string_array(member_codes), normalize_code(code)), lit(False)
    )


def crosses_municipalities(notification_code: Column, residence_code: Column) -> Column:
    """Return whether a case was notified outside its municipality of residence. True if either code is null."""
    return coalesce(notification_code != residence_code, lit(True))


def yearly_file_name(year: Column, zipped: bool = False) -> Column:
    """Return the canonical name of a year's file, or of its archive if `zipped`."""
    suffix = f"{FILE_SUFFIX}.zip" if zipped else FILE_SUFFIX
    return format_string(f"{FILE_PREFIX}%02d{suffix}", pmod(year, lit(100)))


def is_yearly_file(name: Column) -> Column:
    """Return whether a file name has the yearly file prefix and suffix (case-sensitive)."""
    return name.startswith(FILE_PREFIX) & name.endswith(FILE_SUFFIX)


def join_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string, sorted by code point."""
    return array_join(sort_array(names), ", ")
