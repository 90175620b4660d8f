"""Delay curve settings, saved alongside the published curve so that a refresh can reuse them."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from casewatch import folders
from casewatch.columns import with_optional_columns
from casewatch.functions.dates import format_iso_date, parse_date
from casewatch.operators.delay import DEFAULT_RULES, CurveRules

SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class CurveSettings:
    """`snapshot` overrides the latest entry date. `date_formats` (e.g. "DD/MM/YYYY") are accepted besides YYYY-MM-DD."""

    rules: CurveRules = DEFAULT_RULES
    snapshot: date | None = None
    date_formats: tuple[str, ...] = ()

    def with_iso_dates(self, cases: DataFrame) -> DataFrame:
        """Normalize onset and entry dates to YYYY-MM-DD where they exactly match one of `date_formats`."""
        if not self.date_formats:
            return cases
        date_columns = {
            name: coalesce(
                format_iso_date(parse_date(col(name), self.date_formats, padded=False)),
                name,
            )
            for name in ("dt_sin_pri", "dt_digita")
        }
        return with_optional_columns(cases, date_columns).withColumns(date_columns)

    def counts_alike(self, other: "CurveSettings") -> bool:
        """Return whether cohort counts computed with `other` are compatible with these settings."""
        return (
            self.rules.max_delay == other.rules.max_delay
            and self.date_formats == other.date_formats
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the settings as JSON in `folder`."""
        folders.write_text(
            spark,
            f"{folder}/{SETTINGS_FILE}",
            json.dumps(asdict(self), default=date.isoformat),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CurveSettings | None":
        """Load the settings from `folder`, or return None if none are saved there."""
        text = folders.read_text(spark, f"{folder}/{SETTINGS_FILE}")
        if text is None:
            return None
        config = json.loads(text)
        snapshot = config["snapshot"] and date.fromisoformat(config["snapshot"])
        return cls(
            CurveRules(**config["rules"]), snapshot, tuple(config["date_formats"])
        )
