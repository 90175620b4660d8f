"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from casewatch.llm import turn_edits
from casewatch.llm.conversations import repair_conversations
from tests.llm.corpora import normalize_rows, with_conflicting_columns

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
WELL_FORMED = re.compile("(s?(ua)+)?")


def turns_df(spark, rows):
    return spark.createDataFrame(
        pa.table([[row[i] for row in rows] for i in range(4)], schema=SCHEMA)
    ).repartition(3)


def enumerate_repairs(symbols, n_inserts: int, role_prefix: str = ""):
    """Yield (cost, audit) for every edit sequence that produces a well-formed conversation."""
    if not re.fullmatch("s?(ua)*u?", role_prefix):
        return
    if not symbols and WELL_FORMED.fullmatch(role_prefix):
        yield 0, ""
    options = [("I", 5, role, symbols) for role in "ua" if n_inserts]
    for role_code, fault in symbols[:1]:
        options.append(("D", 2, "", symbols[1:]))
        if fault in (None, "truncated"):
            edits = ("K", 0, role_code), ("R", 1, "u"), ("R", 1, "a")
            options.extend(
                (edit, cost + 5 * bool(fault), role, symbols[1:])
                for edit, cost, role in edits
            )
    for edit, cost, role, remaining in options:
        for remaining_cost, audit in enumerate_repairs(
            remaining, n_inserts - (edit == "I"), role_prefix + role
        ):
            yield cost + remaining_cost, edit + audit


def reference_repair(rows: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return one conversation's expected report and repaired turns, using dynamic programming over the last role."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    best_paths, seen, faults = {"": (0, "", None)}, set(), Counter()

    def extend_paths(options: list[tuple], paths: dict) -> dict:
        for (last_role, (cost, audit, history)), (edit, edit_cost, turn) in product(
            best_paths.items(), options
        ):
            role_code = last_role if turn is None else turn[1][:1] or "?"
            if turn is None or last_role + role_code in ("s", "u", "su", "ua", "au"):
                candidate = (
                    cost + edit_cost,
                    audit + edit,
                    history if turn is None else (history, (*turn, edit)),
                )
                paths[role_code] = min(
                    paths.get(role_code, candidate),
                    candidate,
                    key=lambda path: path[:2],
                )
        return paths

    for row in [*rows, None]:
        for _ in range(3):
            best_paths = extend_paths(
                [("I", 5, (None, role, "")) for role in ("user", "assistant")],
                dict(best_paths),
            )
        if row:
            _, turn, role, text = row
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = (
                "blank"
                if not last_char
                else (
                    "duplicate"
                    if (role, text) in seen
                    else "" if last_char in ".!?" else "truncated"
                )
            )
            seen.add((role, text))
            faults[fault] += 1
            edits = [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")] * (
                fault in ("", "truncated")
            )
            keep_options = [
                (edit, cost + 5 * bool(fault), (turn, new_role, text))
                for edit, cost, new_role in edits
            ]
            best_paths = extend_paths([("D", 2, None), *keep_options], {})
    cost, audit, history = min(
        (best_paths[last_role] for last_role in ("", "a")), key=lambda path: path[:2]
    )
    turns = []
    while history:
        history, turn = history
        turns.insert(0, turn)
    turn_numbers = {row[1] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_illegal = sum(
        prev[2][:1] + curr[2][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(rows)
    )
    digest = hashlib.sha256(
        "\n".join(f"{role}:{text}" for _, role, text, _ in turns).encode()
    ).hexdigest()
    return (
        n_gaps,
        faults["blank"],
        faults["duplicate"],
        faults["truncated"],
        n_illegal,
        cost,
        audit,
        digest,
    ), turns


def assert_matches_reference(repair, rows: list[tuple]) -> None:
    turns_by_id = defaultdict(list)
    for conv_id, *turn in rows:
        turns_by_id[conv_id].append(turn)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in turns_by_id.items()
    }
    assert normalize_rows(repair.report().collect()) == normalize_rows(
        (key, *result[0]) for key, result in expected.items()
    )
    assert normalize_rows(repair.turns().collect()) == normalize_rows(
        (key, position, *turn)
        for key, result in expected.items()
        for position, turn in enumerate(result[1])
    )


def test_min_cost_edits_match_brute_force_with_lexicographic_tie_break():
    alphabet = [
        turn_edits.encode_turn(role, fault)
        for role in "suax"
        for fault in (None, "truncated")
    ]
    alphabet.append(turn_edits.encode_turn("u", "blank"))
    for symbols in (
        symbols for length in range(4) for symbols in product(alphabet, repeat=length)
    ):
        audit, end_state = turn_edits.find_min_cost_edits(symbols)
        audit += turn_edits.CLOSING_EDITS[end_state]
        assert (turn_edits.compute_edit_cost(audit, symbols), audit) == min(
            enumerate_repairs(symbols, n_inserts=3)
        )


def test_million_turn_run_needs_few_matrix_steps():
    turn_edits._propagate_costs.cache_clear()
    audit, _ = turn_edits.find_min_cost_edits(
        [turn_edits.encode_turn("user", None)] * 1_000_001
    )
    assert audit == "D" + "KR" * 500_000
    assert turn_edits._propagate_costs.cache_info().misses < 200


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello. "),
        ("user", "And then"),
    ]
    repair = repair_conversations(
        turns_df(spark, [(1, 2 * i, *turn) for i, turn in enumerate(turns)])
    )
    assert repair.report().first()[:-1] == (1, 4, 0, 1, 1, 3, 5, "KKDRD")
    assert [row.role for row in repair.turns().orderBy("position").collect()] == [
        "system",
        "user",
        "assistant",
    ]


def test_results_are_independent_of_chunk_size(spark):
    rng, rows = random.Random(0), []
    roles = ["user", "assistant"] * 3 + ["system", "tool", "admin", "", None]
    for conv_id, n_runs in [
        *((i, rng.randint(1, 6)) for i in range(150)),
        (None, 9),
        (-1, 250),
    ]:
        for run in range(n_runs):
            role = rng.choice(roles)
            ending = rng.choice([".", "!\n", "? ", "", " "])
            for step in range(rng.choice([1, 1, 1, 2, 3, 9])):
                turn = rng.choice([10 * run + step] * 8 + [10 * run, None])
                text = rng.choice(
                    [f"é{rng.randrange(30 * n_runs)}{ending}"] * 9 + [None, "", " \t"]
                )
                rows.extend([(conv_id, turn, role, text)] * rng.choice([1] * 9 + [2]))
    rows += [(-2, None, "user", "Again.")] * 300 + [
        (-3, 0, "user", "long " * 1_200_000 + "."),
        (-3, 1, "user", "Ok."),
    ]
    for chunk_size in (7, 4096):
        assert_matches_reference(
            repair_conversations(
                with_conflicting_columns(turns_df(spark, rows)), chunk_size
            ),
            rows,
        )


def test_large_conversation_is_repaired_in_bounded_chunks(spark):
    turns = spark.range(60_000).selectExpr(
        "0L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text"
    )
    repair = repair_conversations(turns, stretch_turns=500)
    assert repair.parts.agg(F.max(size("turns"))).first()[0] <= 500
    assert repair.report().select("cost", "audit").collect() == [
        (30_000, "KR" * 30_000)
    ]


def test_sample_conversations_match_reference(spark, corpus_dir):
    turns = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    assert_matches_reference(
        repair_conversations(turns), turns.select(SCHEMA.names).collect()
    )


def test_empty_input_returns_no_conversations(spark):
    assert_matches_reference(repair_conversations(turns_df(spark, [])), [])
