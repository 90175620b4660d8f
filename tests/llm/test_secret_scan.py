"""All credentials in this module are fake test data."""

import base64
import hashlib
import math
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from casewatch.llm import queries, randomness, secret_scan
from casewatch.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents_df,
    normalize_rows,
    with_conflicting_columns,
)

KEY = "q7Xv2LmZ9rTb4KwYp1Hs8NdGc5Jf"
ROWS = [
    *EDGE_CASE_ROWS,
    (20, "😀é PassWord = 'hunter2' and token:12345 and api_key\"=\"abcdef"),
    (21, f"AKIA{'A' * 15} AKIA{'B' * 16}é{'a' * 23} {'b' * 24}"),
    (22, f"secret={'0' * 30} token=token =abcdefg to\u212aen=abcdefg"),
    (23, " ".join(f"apikey={number:06d}" for number in range(3000))),
]
NON_SECRET_TOKENS = [
    "getUserAccountSettings2Handler",
    "usr/local/lib/python3/site-packages/requests",
    "abcdefghijklmnopqrstuvwxyz012345",
    "x1x1x1x1x1x1x1x1x1x1x1x1",
    "the-best-restaurants-in-the-city-2024",
    "Donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123",
    "convertUtf8ToBase64String",
    "AbstractOAuth2TokenProvider",
    "Win32ProcessStartupInfo",
]
NAME_WORDS = """
    get set read write parse build create update check load query fetch merge verify default maximum buffer stream
    client server request response handler factory config context manager index json http url max job key zip lock
    cache queue thread pool size count offset window matrix pixel quick proxy block chunk async
""".split()
NUMBERED_WORDS = "utf8 base64 sha256 md5 x509 ipv6 int32 v2 oauth2 s3 h264 win32 log4j 2024 i18n float64".split()
# Runs in a subprocess because the JVM heap size is fixed at startup.
HUGE_TOKEN_JOB = """
import sys
from casewatch.llm.secret_scan import redact_secrets
from casewatch.session import build_session
spark = build_session({"spark.master": "local[2]", "spark.driver.memory": "1800m"})
print(redact_secrets(spark.read.text(sys.argv[1]).toDF("text")).first().text[:100])
"""


def generate_identifiers(count: int, rng: random.Random) -> list[str]:
    """Generate identifiers and paths in common naming styles, each containing a number."""
    identifiers = []
    for i in range(count):
        words = [*rng.sample(NAME_WORDS, 3), rng.choice(NUMBERED_WORDS)]
        while len("".join(words)) < 20:
            words.append(rng.choice(NAME_WORDS))
        rng.shuffle(words)
        pascal_case = "".join(map(str.capitalize, words))
        delimited = [separator.join(words) for separator in "_-/"]
        styles = [
            pascal_case,
            pascal_case[0].lower() + pascal_case[1:],
            delimited[0].upper(),
            *delimited,
        ]
        identifiers.append(styles[i % len(styles)])
    return identifiers


def collect_flagged_tokens(spark, tokens: list[str], **options) -> set[str]:
    docs = documents_df(spark, list(enumerate(f"é {token}." for token in tokens)))
    return {
        row.text[span.start : span.end]
        for row in find_secrets(docs, **options).collect()
        for span in row.secrets
    }


def reference_spans(text: str | None) -> list[tuple]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_regex_reference(spark):
    actual = (
        find_secrets(with_conflicting_columns(documents_df(spark, ROWS)))
        .select("doc_id", "secrets")
        .collect()
    )
    assert normalize_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in actual
    ) == normalize_rows((doc_id, reference_spans(text)) for doc_id, text in ROWS)


@pytest.mark.parametrize("chunk_chars", [1, 9, 26, 4096])
def test_randomness_p_values_match_formulas_for_any_chunk_size(
    spark, monkeypatch, chunk_chars
):
    monkeypatch.setattr(randomness, "CHUNK_CHARS", chunk_chars)
    alphabet, normal_cdf, token = (
        randomness.ALPHABETS["base62"],
        NormalDist().cdf,
        col("token"),
    )
    tokens = spark.createDataFrame(
        [(KEY,), ("getUserAccountSettings2Handler",)], "token string"
    )
    for token, p_values in tokens.select(
        token, randomness.run_randomness_tests(token, randomness.encoding(token))
    ).collect():
        centered, n = [alphabet.index(character) - 30.5 for character in token], len(
            token
        )
        chi_squared = sum(
            (Counter(token)[character] - n / 62) ** 2 / (n / 62)
            for character in alphabet
        )
        products = [left * right for left, right in zip(centered, centered[1:])]
        n_sign_changes = sum(product < 0 for product in products)
        expected = (
            normal_cdf(
                (1 - 2 / 549 - (chi_squared / 61) ** (1 / 3)) / (2 / 549) ** 0.5
            ),
            2 * normal_cdf(-abs(n_sign_changes - (n - 1) / 2) / ((n - 1) / 4) ** 0.5),
            2 * normal_cdf(-abs(sum(products)) / ((62**2 - 1) / 12) / (n - 1) ** 0.5),
        )
        assert p_values[:3] == pytest.approx(expected, abs=1e-6)
        bigrams = list(zip(token, token[1:]))
        likelihood_ratios = (
            math.prod(
                62
                * randomness.identifier_transition_probabilities(a, alphabet, style)[
                    alphabet.index(b)
                ]
                for a, b in bigrams
            )
            for style in randomness.IDENTIFIER_STYLES
        )
        assert p_values.class_runs == pytest.approx(
            min(1, 3 / max(likelihood_ratios)), rel=2e-3
        )


def test_flags_random_keys_in_every_encoding_but_not_ordinary_tokens(spark):
    rng = random.Random(0)
    key_specs = [
        (alphabet, length)
        for alphabet in randomness.ALPHABETS.values()
        for length in (22, 32, 64)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in key_specs * 10
    ]
    flagged = collect_flagged_tokens(spark, keys + NON_SECRET_TOKENS * 20)
    assert flagged <= set(keys)
    assert len(flagged) >= 0.93 * len(keys)


def test_flagged_tokens_match_benjamini_hochberg_reference_with_few_false_positives(
    spark,
):
    rng = random.Random(1)
    key_specs = [
        (randomness.ALPHABETS[name], length)
        for name in ("base62", "base64-url")
        for length in (20, 27, 30, 44)
    ]
    keys = {
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in key_specs * 75
    }
    identifiers = set(generate_identifiers(600, rng))
    token = col("token")
    tokens = spark.createDataFrame(zip(keys | identifiers), "token string").where(
        secret_scan._score_token(token).isNotNull()
    )
    scored = tokens.withColumn("encoding", randomness.encoding(token))
    scored = scored.withColumn(
        "tests", randomness.run_randomness_tests(token, col("encoding"))
    )
    buckets, expected = defaultdict(list), set()
    for text, encoding, p_value in scored.select(
        token, "encoding", randomness.combined_p(col("tests"))
    ).collect():
        rounded_p_value = 10 ** (math.ceil(10 * math.log10(p_value)) / 10)
        buckets[encoding, math.floor(2 * math.log2(len(text) / 20))].append(
            (rounded_p_value, text)
        )
    for bucket in map(sorted, buckets.values()):
        ranks = (
            rank
            for rank, (p_value, _) in enumerate(bucket, 1)
            if p_value <= 0.05 * rank / len(bucket)
        )
        expected.update(text for _, text in bucket[max(ranks, default=0) :])

    assert collect_flagged_tokens(spark, [*keys, *identifiers]) == expected
    assert len(expected & identifiers) <= 0.02 * len(identifiers)
    assert len(expected & keys) >= 0.95 * len(keys)


def test_lower_min_token_chars_detects_shorter_keys(spark):
    tokens = [KEY[:14], "readUtf8Stream", KEY[:11]]
    assert collect_flagged_tokens(spark, tokens) == set()
    assert collect_flagged_tokens(spark, tokens, min_token_chars=12) == {KEY[:14]}


def test_multi_megabyte_token_is_fully_redacted_with_small_heap(tmp_path):
    image = base64.b64encode(random.Random(0).randbytes(18 * 1024 * 1024))
    (tmp_path / "page.txt").write_bytes(b"An image, " + image + b", ends here.")
    command = [sys.executable, "-c", HUGE_TOKEN_JOB, str(tmp_path / "page.txt")]
    job = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=900,
    )
    assert job.stdout.splitlines()[-1:] == [
        "An image, [SECRET], ends here."
    ], job.stderr[-2000:]


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    rows = [
        (1, f"😀 secret={'0' * 30}\ufeffand {KEY}"),
        (2, None),
        (3, "clean"),
        (4, f"AKIA{'B' * 16}{'c' * 24} x"),
    ]
    docs = with_conflicting_columns(documents_df(spark, rows)).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    redacted = redact_secrets(docs, placeholder="_")
    assert redacted.dtypes == docs.dtypes
    assert sorted(redacted.select("doc_id", "text", "n_chars").collect()) == [
        (1, "😀 _\ufeffand _", 9),
        (2, None, -1),
        (3, "clean", -1),
        (4, "_ x", 3),
    ]


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents_df(spark, [])).collect() == []


def test_report_computes_counts_and_digests_without_python_udfs(
    spark, corpus_dir, capsys
):
    report = queries.secret_findings(spark, corpus_dir)
    expected = []
    for row in queries.table(spark, corpus_dir).collect():
        spans = reference_spans(row.text)
        counts = Counter(span[0] for span in spans)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (
                row.doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                digest,
                serialized,
            )
        )
    assert sorted(report.collect()) == sorted(expected)
    report.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
