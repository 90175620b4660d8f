"""Case definitions and decoding of coded fields. Codes are matched exactly, without normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    greatest,
    lit,
    lpad,
    when,
)

from casewatch.functions.text import is_digits, present
from casewatch.layout import (
    CONFIRMED,
    DIED_OF_DISEASE,
    DISCARDED,
    INCONCLUSIVE,
    NO,
    YES,
)

OLDEST_AGE_BAND = 80


def is_confirmed() -> Column:
    """Return whether the investigation confirmed the case."""
    return col("classi_fin").eqNullSafe(CONFIRMED)


def is_probable() -> Column:
    """Return whether the case is probable, meaning not discarded. Includes open cases."""
    return ~col("classi_fin").eqNullSafe(DISCARDED)


def died_of_disease() -> Column:
    """Return whether the outcome is a death attributed to the disease."""
    return col("evolucao").eqNullSafe(DIED_OF_DISEASE)


def is_yes(col_name: str) -> Column:
    """Return whether a yes/no answer or test result is positive."""
    return expr(f"{col_name} <=> '{YES}'")


def parse_yes_no(col_name: str) -> Column:
    """Parse a yes/no code as a boolean, or null for any other value."""
    return expr(f"CASE {col_name} WHEN '{YES}' THEN true WHEN '{NO}' THEN false END")


def final_classification() -> Column:
    """Return 'confirmed' or 'discarded', or null for any other classification."""
    code = col("classi_fin")
    return when(code == CONFIRMED, "confirmed").when(code == DISCARDED, "discarded")


def case_class() -> Column:
    """Return 'confirmed', 'discarded', 'inconclusive', 'open' (unclassified) or 'other' (unknown code)."""
    unresolved_class = when(col("classi_fin") == INCONCLUSIVE, "inconclusive").when(
        present("classi_fin").isNull(), "open"
    )
    return coalesce(final_classification(), unresolved_class, lit("other"))


def sex() -> Column:
    """Return 'F' or 'M', or null for any other value."""
    return when(col("cs_sexo").isin("F", "M"), col("cs_sexo"))


def age_years() -> Column:
    """Decode age to completed years, or null. Codes are a unit digit (1 hours, 2 days, 3 months, 4 years) and a count."""
    code = col("nu_idade_n")
    return when(
        is_digits(code, 4) & code.between("1000", "4120"),
        greatest(code.try_cast("int") - 4000, lit(0)),
    )


def age_decade(age: Column) -> Column:
    """Return the lower bound of an age's ten-year band, or null. The oldest band is open-ended."""
    return when(age >= OLDEST_AGE_BAND, OLDEST_AGE_BAND).otherwise(age - age % 10)


def age_band(decade: Column) -> Column:
    """Return the label for an `age_decade`: '0-9' to '70-79', '80+' or 'unknown'."""
    return (
        when(decade == OLDEST_AGE_BAND, f"{OLDEST_AGE_BAND}+")
        .when(decade.isNotNull(), format_string("%d-%d", decade, decade + 9))
        .otherwise("unknown")
    )


def answer_bitmask(columns: Sequence[str], code: str = YES) -> Column:
    """Build a bitmask with a bit set for each column equal to `code`. The first column is the most significant bit.

    Grouping by this single integer is much cheaper than grouping by all the string columns.
    """
    return expr(
        " + ".join(
            f"IF({name} = '{code}', {get_bit_value(name, columns)}, 0)"
            for name in columns
        )
    )


def get_bit_value(col_name: str, columns: Sequence[str]) -> int:
    """Return the value of a column's bit in `answer_bitmask(columns)`."""
    return 1 << (len(columns) - 1 - columns.index(col_name))


def format_bitmask(bitmask: Column, columns: Sequence[str]) -> Column:
    """Format `answer_bitmask(columns)` as a binary string with one digit per column."""
    return lpad(F.bin(bitmask), len(columns), "0")
