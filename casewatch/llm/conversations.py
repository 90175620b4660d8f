"""Repair the structure of chat transcripts using the minimum-cost edits chosen by `turn_edits`.

All turns are range-partitioned and sorted once, then split into bounded chunks (identified by the `stretch`
column), so a conversation of any length is distributed across tasks. Nearly every conversation fits in one
chunk and needs no coordination. For the rest, chunks exchange two small summaries: which turns duplicate those
of an earlier chunk, and the chunk's transition costs between states. Each chunk is then repaired independently,
using its entry and exit states on the conversation's optimal path.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    right,
    rtrim,
    sha2,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from casewatch.llm import turn_edits
from casewatch.llm.texts import run_starts, split_batches_by_bytes, text
from casewatch.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    TRUNCATED,
)
from casewatch.workspace import materialize

CHUNK_TURNS = 4096
CHUNK_BYTES = 4 * 1024 * 1024
SENTENCE_ENDS = ".!?"
# Allowed pairs of consecutive roles, written as role initials.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_TURN_FIELDS = {"turn": pa.int64(), "role": pa.string(), "text": pa.string()}
_TRANSITIONS_TYPE = pa.list_(pa.list_(pa.int64()))
# The context a chunk needs from the rest of its conversation. `exit` is null for the last chunk.
_BOUNDARY_SCHEMA = pa.schema(
    {
        "stretch": pa.int64(),
        "entry": pa.int8(),
        "exit": pa.int8(),
        "last_turn": pa.int64(),
        "last_role": pa.string(),
    }
)
_REPAIRED_SCHEMA = pa.schema(
    dict.fromkeys(COUNT_COLUMNS, pa.int64())
    | {
        "audit": pa.string(),
        "turns": pa.list_(pa.struct(_TURN_FIELDS | {"edit": pa.string()})),
    }
)
_PASSTHROUGH_COLUMNS = ["conv_id", "stretch", "is_whole"]


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks: `whole` holds those known to be complete conversations, and `parts` holds the rest."""

    whole: DataFrame
    parts: DataFrame

    def turns(self) -> DataFrame:
        """Return repaired turns: conv_id, zero-based position, original turn (null if inserted), role, text, edit."""
        size = F.size("turns").cast("long")
        running_window = Window.partitionBy("conv_id").orderBy("stretch")
        sizes = self.parts.select("conv_id", "stretch", size.alias("size"))
        offsets = sizes.select(
            "stretch", (F.sum("size").over(running_window) - col("size")).alias("base")
        )
        chunks = self.whole.withColumn("base", lit(0)).unionByName(
            self.parts.join(offsets, "stretch")
        )
        exploded = chunks.select("conv_id", "base", posexplode("turns"))
        return exploded.selectExpr("conv_id", "base + pos AS position", "col.*")

    def report(self) -> DataFrame:
        """Return each conversation's conv_id, `COUNT_COLUMNS`, audit, and repaired_sha256 of its `role:text` lines.

        The digest must be computed sequentially, so all chunks of a conversation are streamed through one task.
        """
        lines = transform(
            "turns", lambda turn: concat_ws(":", turn["role"], turn["text"])
        )
        transcript = array_join(lines, "\n")
        single_chunk_report = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            sha2(transcript, 256).alias("repaired_sha256")
        )
        partial_chunks = self.parts.select(
            "conv_id",
            "stretch",
            *COUNT_COLUMNS,
            "audit",
            transcript.cast("binary").alias("lines")
        )
        sorted_chunks = partial_chunks.repartition("conv_id").sortWithinPartitions(
            "stretch"
        )
        return single_chunk_report.union(
            sorted_chunks.mapInArrow(
                _summarize_conversations, single_chunk_report.schema.toNullable()
            )
        )


def repair_conversations(
    turns: DataFrame, stretch_turns: int = CHUNK_TURNS
) -> RepairResult:
    """Detect faults in `turns` (conv_id, turn, role, text) and make each conversation well-formed at minimum cost.

    Each conversation is ordered by turn (nulls first), then role, then text. A turn is assigned the first fault
    that applies: blank (whitespace only), duplicate (same role and text as an earlier turn) or truncated (does not
    end in one of `SENTENCE_ENDS`). Blank and duplicate turns are deleted, so repeated rows are deduplicated. `gaps`
    counts missing turn numbers, and `illegal` counts adjacent role pairs that are not in `VALID_ROLE_TRANSITIONS`.

    A null text or role is treated as empty, and rows with a null conv_id form one conversation. Texts and
    conversations may be of any length; `stretch_turns`, the maximum turns per chunk, only affects how the work is
    divided. Empty input returns no rows, and other columns are ignored.
    """
    chunks = materialize(_split_into_chunks(turns, stretch_turns))
    partial_chunks = materialize(
        _mark_cross_chunk_duplicates(materialize(chunks.where("NOT is_whole")))
    )
    return RepairResult(
        _repair_chunks(chunks.where("is_whole")),
        _repair_chunks(
            partial_chunks.join(_compute_chunk_boundaries(partial_chunks), "stretch")
        ),
    )


def _detect_text_fault() -> Column:
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    return when(trimmed == "", BLANK).when(
        ~right(trimmed, lit(1)).isin(*SENTENCE_ENDS), TRUNCATED
    )


def _split_into_chunks(turns: DataFrame, stretch_turns: int) -> DataFrame:
    """Group turns into chunks with conv_id, a globally ordered chunk id (`stretch`), is_whole and `turns`.

    A conversation at either edge of a batch slice may continue in another slice, so its is_whole is false.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, CHUNK_BYTES):
            for batch_slice in (
                batch.slice(start, stretch_turns)
                for start in range(0, len(batch), stretch_turns)
            ):
                chunk_starts = run_starts(
                    batch_slice["conv_id"]
                    .dictionary_encode("encode")
                    .indices.to_numpy()
                )
                turn_structs = batch_slice.select(
                    [*_TURN_FIELDS, "fault"]
                ).to_struct_array()
                turn_lists = pa.ListArray.from_arrays(
                    np.append(chunk_starts, len(batch_slice)), turn_structs
                )
                is_complete = (chunk_starts > 0) & (chunk_starts < chunk_starts[-1])
                columns = [
                    batch_slice["conv_id"].take(chunk_starts),
                    batch_slice["stretch"].take(chunk_starts),
                    pa.array(is_complete),
                    turn_lists,
                ]
                yield pa.record_batch(columns, names=[*_PASSTHROUGH_COLUMNS, "turns"])

    role = coalesce(col("role").cast("string"), lit(""))
    normalized = turns.select(
        "conv_id",
        col("turn").cast("long"),
        make_valid_utf8(role),
        make_valid_utf8(text()),
    )
    # Add the source partition id as a tiebreaker so that even identical rows are distributed across tasks.
    ordered = normalized.toDF("conv_id", *_TURN_FIELDS).withColumn(
        "origin", spark_partition_id()
    )
    ordered = ordered.orderBy(ordered.columns).drop("origin")
    annotated = ordered.withColumns(
        {"stretch": monotonically_increasing_id(), "fault": _detect_text_fault()}
    )
    schema_template = annotated.select(
        "conv_id", "stretch", lit(True), array(struct(*_TURN_FIELDS, "fault"))
    ).toDF(*_PASSTHROUGH_COLUMNS, "turns")
    return annotated.mapInArrow(build_chunks, schema_template.schema.toNullable())


def _mark_cross_chunk_duplicates(chunks: DataFrame) -> DataFrame:
    """Add `seen`: the first position in a chunk of each (role, text) pair that also occurs in an earlier chunk."""
    dedup_key = struct(col("col.role"), unhex(sha2("col.text", 256))).alias("wording")
    exploded = chunks.select("conv_id", "stretch", posexplode("turns"))
    first_occurrences = exploded.groupBy("conv_id", dedup_key, "stretch").agg(
        F.min("pos").alias("pos")
    )
    is_duplicate = col("stretch") > F.min("stretch").over(
        Window.partitionBy("conv_id", "wording")
    )
    duplicates = first_occurrences.withColumn("is_later", is_duplicate).where(
        "is_later"
    )
    return chunks.join(
        duplicates.groupBy("stretch").agg(collect_list("pos").alias("seen")),
        "stretch",
        "left",
    )


def _compute_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Return one `_BOUNDARY_SCHEMA` row per chunk.

    The task for a conversation receives only a few dozen numbers per chunk, not the turns themselves.
    """

    def compute_transitions(turns: pa.Array, seen: pa.Array) -> pa.Array:
        symbols = (
            _turns_to_symbols(chunk_turns.as_py(), chunk_seen.as_py())
            for chunk_turns, chunk_seen in zip(turns, seen)
        )
        return pa.array(map(turn_edits.crossings, symbols), _TRANSITIONS_TYPE)

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("stretch")
        states = turn_edits.resolve_boundary_states(summaries["ways"].to_pylist())
        lagged_columns = (
            [None, *summaries[name].to_pylist()[:-1]] for name in ("turn", "role")
        )
        return pa.table(
            [summaries["stretch"], states[:-1], [*states[1:-1], None], *lagged_columns],
            schema=_BOUNDARY_SCHEMA,
        )

    transitions = arrow_udf(compute_transitions, from_arrow_type(_TRANSITIONS_TYPE))(
        "turns", "seen"
    )
    last_turn = element_at("turns", -1)
    summaries = chunks.select(
        "conv_id",
        "stretch",
        transitions,
        last_turn["turn"],
        left(last_turn["role"], lit(1)),
    )
    by_conversation = summaries.toDF(
        "conv_id", "stretch", "ways", "turn", "role"
    ).groupBy("conv_id")
    return by_conversation.applyInArrow(
        resolve_boundaries, from_arrow_schema(_BOUNDARY_SCHEMA)
    )


def _repair_chunks(chunks: DataFrame) -> DataFrame:
    def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_rows = max(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1)
            for batch_slice in (
                batch.slice(start, slice_rows)
                for start in range(0, len(batch), slice_rows)
            ):
                results = [
                    _repair_chunk(**chunk)
                    for chunk in batch_slice.drop_columns(
                        _PASSTHROUGH_COLUMNS
                    ).to_pylist()
                ]
                columns = (
                    batch_slice.select(_PASSTHROUGH_COLUMNS).columns
                    + pa.RecordBatch.from_pylist(results, _REPAIRED_SCHEMA).columns
                )
                yield pa.record_batch(
                    columns, names=_PASSTHROUGH_COLUMNS + _REPAIRED_SCHEMA.names
                )

    schema = chunks.select(_PASSTHROUGH_COLUMNS).schema.toNullable()
    for field in from_arrow_schema(_REPAIRED_SCHEMA):
        schema.add(field)
    return chunks.mapInArrow(repair_batches, schema)


def _turns_to_symbols(
    turns: list[dict], seen: list[int] | None
) -> list[turn_edits.TurnSymbol]:
    seen_keys = {(turns[pos]["role"], turns[pos]["text"]) for pos in seen or ()}
    symbols = []
    for turn in turns:
        dedup_key = turn["role"], turn["text"]
        is_duplicate = turn["fault"] != BLANK and dedup_key in seen_keys
        symbols.append(
            turn_edits.encode_turn(
                turn["role"], DUPLICATE if is_duplicate else turn["fault"]
            )
        )
        seen_keys.add(dedup_key)
    return symbols


def _repair_chunk(
    turns: list[dict],
    seen: list[int] | None = None,
    entry: int = turn_edits.START,
    exit: int | None = None,
    last_turn: int | None = None,
    last_role: str | None = None,
) -> dict:
    """Repair one chunk and return its `COUNT_COLUMNS` values, its portion of the audit and its repaired turns."""
    symbols = _turns_to_symbols(turns, seen)
    if exit is None:
        audit, end_state = turn_edits.find_min_cost_edits(symbols, entry)
        audit += turn_edits.CLOSING_EDITS[end_state]
    else:
        audit, _ = turn_edits.find_min_cost_edits(
            symbols, entry, turn_edits.end_state_costs(exit)
        )
    turn_numbers = [
        number
        for number in (last_turn, *(turn["turn"] for turn in turns))
        if number is not None
    ]
    role_initials = [
        role[:1]
        for role in (last_role, *(turn["role"] for turn in turns))
        if role is not None
    ]
    fault_counts = Counter(symbol.fault for symbol in symbols)
    return {fault: fault_counts[fault] for fault in FAULTS} | {
        "gaps": (
            turn_numbers[-1] - turn_numbers[0] + 1 - len(set(turn_numbers))
            if turn_numbers
            else 0
        ),
        "illegal": sum(
            first + second not in VALID_ROLE_TRANSITIONS
            for first, second in pairwise(role_initials)
        ),
        "cost": turn_edits.compute_edit_cost(audit, symbols),
        "audit": audit,
        "turns": list(_apply_edits(iter(turns), audit, entry)),
    }


def _apply_edits(turns: Iterator[dict], edits: str, state: int) -> Iterator[tuple]:
    for edit in edits:
        turn = {"turn": None, "text": ""} if edit == INSERT else next(turns)
        if edit != DELETE:
            role = turn["role"] if edit == KEEP else turn_edits.expected_role(state)
            state = turn_edits.get_next_state(state, role)
            yield turn["turn"], role, turn["text"], edit


def _summarize_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted chunks into one report row per conversation, holding only one chunk's text at a time."""
    chunks = (batch.slice(pos, 1) for batch in batches for pos in range(len(batch)))
    for _, conversation_chunks in groupby(
        chunks, lambda chunk: chunk["conv_id"][0].as_py()
    ):
        totals = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        for chunk in conversation_chunks:
            [row] = chunk.to_pylist()
            totals.update({name: row[name] for name in COUNT_COLUMNS})
            audits.append(row["audit"])
            if row["lines"]:
                digest.update(separator + row["lines"])
                separator = b"\n"
        summary = {
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.record_batch(
            {"conv_id": chunk["conv_id"]}
            | {name: [value] for name, value in summary.items()}
        )
