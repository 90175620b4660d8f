"""Dashboard tables that are updated as late notifications arrive. Their size is bounded by locations times days."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casewatch.layout import EXPECTED_YEARS
from casewatch.operators.incidence import weekly_counts
from casewatch.operators.outbreaks import SPELL_SCHEMA, merge_spells, onset_days
from casewatch.operators.timeliness import entry_windows
from casewatch.streaming.sinks import MergedTable, start, upsert_on

SPELL_BUCKETS = 8


def weekly_counts_table(path: str) -> MergedTable:
    """Return the table of weekly cases per municipality, partitioned by epi year.

    Years before the expected range go into the first partition.
    """
    return MergedTable(
        path,
        "cod6 string, epi_week string, n_notified bigint, n_probable bigint, n_confirmed bigint,"
        " incidence double, last_entry date",
        f"greatest(left(epi_week, 4), '{EXPECTED_YEARS[0]}')",
        upsert_on(["cod6", "epi_week"]),
    )


def start_weekly_counts(
    cases: DataFrame,
    population: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the municipality-week counts updated by each micro-batch into `weekly_counts_table`."""
    return weekly_counts_table(path).follow(
        weekly_counts(cases, population), checkpoint, trigger_interval
    )


def entry_windows_table(path: str) -> MergedTable:
    """Return the table of entry volume and delay per state and sliding window, partitioned by year."""
    return MergedTable(
        path,
        "uf string, window_end date, n_entered bigint, n_timed bigint, mean_delay double",
        f"greatest(year(window_end), {EXPECTED_YEARS[0]})",
        upsert_on(["uf", "window_end"]),
    )


def start_entry_windows(
    cases: DataFrame,
    population: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the windows updated by each micro-batch into `entry_windows_table`."""
    return entry_windows_table(path).follow(
        entry_windows(cases, population), checkpoint, trigger_interval
    )


def spells_table(path: str) -> MergedTable:
    """Return the table of current transmission spells, hash-partitioned by municipality since spells can span years."""
    return MergedTable(
        path,
        SPELL_SCHEMA,
        f"pmod(xxhash64(cod6), {SPELL_BUCKETS})",
        lambda existing_df, updates_df: merge_spells(
            existing_df.unionByName(updates_df)
        ),
    )


def start_spells(
    cases: DataFrame,
    population: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch's onset days into `spells_table`, which is the query's only state.

    Spark's session windows cannot retract two spells that a late case has merged without
    re-emitting every spell after each batch.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spells_table(path).apply(onset_days(batch_df, population), batch_id, checkpoint)

    # Column pruning does not apply through `foreachBatch`, so select the required columns first.
    projected_df = cases.select("id_mn_resi", "dt_sin_pri", "classi_fin")
    return start(
        projected_df.writeStream.foreachBatch(merge_batch), checkpoint, trigger_interval
    )
