import base64
import random
import re
import sys
import tracemalloc
from collections import Counter
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casewatch.llm import bpe, byte_pairs, queries
from casewatch.llm.bpe import compile_lexicon, decode_ids, encode_texts
from casewatch.llm.byte_pairs import (
    BytePairMerger,
    WordSplitter,
    parse_tokenizer_definition,
)
from casewatch.llm.encoding import tokenizer_path
from casewatch.llm.texts import flatten
from casewatch.llm.transducer import Transducer, compile_transducer
from tests.llm.corpora import (
    documents_df,
    normalize_rows,
    generate_prose,
    sha256,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"  \n\t''sSstdm1²é東😀.!\xa0\x85\x1c\u0301\u2003",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.ROUND_TRIP_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


def look_up(transducer: Transducer, words: list[bytes]) -> dict[bytes, list[int]]:
    is_known, word_indices, ids = transducer.look_up(
        *flatten(pa.array(words, pa.binary()))
    )
    return {words[i]: ids[word_indices == i].tolist() for i in np.flatnonzero(is_known)}


def test_transducer_is_minimal_and_accepts_exactly_its_words(tmp_path):
    rng = random.Random(0)
    candidates = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 6))) for _ in range(2000)}
    )
    words = {
        word: [sum(word[i : i + 2]) for i in range(0, len(word), 2)]
        for word in sorted(candidates)[::2]
    }
    (tmp_path / "words").write_bytes(compile_transducer(words))
    transducer = Transducer(str(tmp_path / "words"))
    assert look_up(transducer, candidates) == words

    def get_state_signature(prefix: bytes) -> frozenset:
        ids_by_suffix = {
            word[len(prefix) :]: ids
            for word, ids in words.items()
            if word.startswith(prefix)
        }
        n_common = len(commonprefix(list(ids_by_suffix.values())))
        return frozenset(
            (suffix, tuple(ids[n_common:])) for suffix, ids in ids_by_suffix.items()
        )

    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    assert (
        transducer.n_states
        == len(set(map(get_state_signature, prefixes))) + 1
        < len(prefixes) / 2
    )


def assert_splits_match_tokenizer(
    tokenizer: Tokenizer, texts: list[str], step_bytes: int
) -> None:
    words = []
    starts = []
    special_token = "<|endoftext|>"
    for block, text_offsets in WordSplitter([special_token.encode()]).split(
        pa.array(texts, pa.binary()), step_bytes
    ):
        starts.extend(len(words) + text_offsets)
        words.extend(block.cast(pa.string()).to_pylist())

    def pre_tokenize(segment: str) -> list[str]:
        spans = (
            [(0, None)]
            if segment == special_token
            else (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(segment))
        )
        return [segment[slice(*span)] for span in spans]

    expected = [
        sum(map(pre_tokenize, re.split(f"({re.escape(special_token)})", text)), [])
        for text in texts
    ]
    assert [
        words[start:end] for start, end in zip(starts, [*starts[1:], None])
    ] == expected


def test_word_splits_match_reference_across_unicode(tokenizer):
    chars = map(
        chr,
        [
            *range(0x3100),
            *range(0x3100, 0xD800, 37),
            *range(0xE000, sys.maxunicode, 101),
        ],
    )
    assert_splits_match_tokenizer(
        tokenizer, [f"a{char}1{char} {char}{char}'s{char}" for char in chars], 100_000
    )


def test_word_splits_match_reference_for_long_text_in_small_chunks(tokenizer):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices([*FRAGMENTS, "z" * 150], k=length))
        for length in (0, 9000, 0, 0, 3, 2000)
    ]
    assert_splits_match_tokenizer(tokenizer, texts, 40)


@pytest.mark.parametrize("step_bytes", [1, 101, 250])
def test_word_splits_match_reference_for_runs_longer_than_chunk_size(
    tokenizer, step_bytes
):
    rng = random.Random(step_bytes)

    def generate_run() -> str:
        return rng.choice([*FRAGMENTS, "'!", "\n "]) * rng.choice(
            [1, 1, rng.randint(2, 300)]
        )

    texts = [
        "".join(generate_run() for _ in range(n_runs))
        for n_runs in (2000, 0, *[1, 2, 3] * 100)
    ]
    assert_splits_match_tokenizer(tokenizer, texts, step_bytes)


@pytest.mark.parametrize("heap_bytes", [1, 7, 200])
def test_chunked_merge_of_long_words_matches_reference(
    tokenizer, tokenizer_file, monkeypatch, heap_bytes
):
    monkeypatch.setattr(byte_pairs, "STEP_BYTES", 100)
    rng = random.Random(heap_bytes)
    alphabets = ["a", "ab", "aaaaaaaaab", "etaoin", "-", "=-", "東京é", "0", "0123"]
    words = [
        "".join(rng.choices(letters, k=rng.randint(0, 700)))
        for letters in alphabets * 4
    ]
    merger = BytePairMerger(
        *parse_tokenizer_definition(Path(tokenizer_file).read_text(encoding="utf-8"))[
            :2
        ],
        heap_bytes,
    )
    assert merger.merge(pa.array(words)).to_pylist() == [
        tokenizer.encode(word).ids for word in words
    ]


def test_trailing_byte_can_change_all_preceding_tokens():
    # Later pairs have higher merge priority, so the word is merged from right to left.
    vocab = [bytes([byte]) for byte in range(256)] + [
        bytes([byte, byte + 1]) for byte in range(255)
    ]
    merger = BytePairMerger(
        vocab,
        np.array([(byte, byte + 1, 256 + byte) for byte in reversed(range(255))]),
        10,
    )
    actual = merger.merge(pa.array([bytes(range(200)), bytes(range(201))])).to_pylist()
    assert actual == [[*range(256, 456, 2)], [0, *range(257, 457, 2)]]


@pytest.mark.parametrize("kind", ["rule", "image"])
def test_peak_memory_is_bounded_for_very_long_words(tokenizer_file, monkeypatch, kind):
    monkeypatch.setattr(byte_pairs, "STEP_BYTES", 1 << 16)
    text = (
        b"=" * (1 << 21)
        if kind == "rule"
        else base64.b64encode(random.Random(0).randbytes(3 << 19))
    )
    vocab, merges, added_tokens = parse_tokenizer_definition(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    splitter = WordSplitter(list(added_tokens))
    merger = BytePairMerger(vocab, merges)
    texts = pa.array([text])
    tracemalloc.start()
    try:
        n_split_bytes = sum(
            len(flatten(words)[0]) for words, _ in splitter.split(texts, 1 << 16)
        )
        ids = merger.merge(texts).flatten()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        n_split_bytes == len(text)
        and b"".join(map(vocab.__getitem__, ids.to_numpy().tolist())) == text
    )
    assert peak_bytes < 16 * len(text)


@pytest.mark.parametrize("max_words", [0, 300, 100_000])
def test_token_ids_match_reference_for_any_lexicon_size(
    spark, mixed_rows, tokenizer, tokenizer_file, max_words
):
    rng = random.Random(max_words)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)]
    texts += [
        "".join(rng.choices(letters, k=20_000))
        for letters in ("ab", "etaoin", "=-", " ", "東京é", "0123")
    ]
    rows = mixed_rows + list(enumerate([*texts, generate_prose(1, 1000) * 200], 10_000))
    docs = with_conflicting_columns(documents_df(spark, rows)).selectExpr(
        "*", "'extra' AS token_ids", "0 AS decoded"
    )
    encoded_df = encode_texts(
        docs, compile_lexicon(docs, tokenizer_file, max_words), decode_again=True
    )
    assert normalize_rows(encoded_df.collect()) == normalize_rows(
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    )


def test_lexicon_contains_most_frequent_words(
    spark, mixed_rows, tokenizer, tokenizer_file, tmp_path
):
    rows = mixed_rows[:100]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    counts = Counter(
        text[slice(*span)].encode()
        for _, text in rows
        for _, span in pre_tokenize(text)
    )
    compile_lexicon(documents_df(spark, rows), tokenizer_file, 500, str(tmp_path))
    [path] = tmp_path.glob("*.fst")
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:500]
    lexicon_entries = look_up(Transducer(str(path)), list(counts))
    assert lexicon_entries == {
        word: tokenizer.encode(word.decode()).ids for word in top_words
    }


def test_remote_lexicon_is_distributed_to_executors(spark, tokenizer, tokenizer_file):
    docs = documents_df(spark, [(1, "one two one")])
    # Strip the URI scheme to simulate a path in remote storage.
    remote_lexicon = bpe.Lexicon(
        tokenizer_file, compile_lexicon(docs, tokenizer_file).path.removeprefix("file:")
    )
    assert (
        encode_texts(docs, remote_lexicon).first().token_ids
        == tokenizer.encode("one two one").ids
    )


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, tokenizer_file):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(400), 50_256, 50_257, 10**6], k=rng.randint(0, 9))
        for _ in range(2000)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, 64, -1]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.decoded for row in decode_ids(ids_df, tokenizer_file).collect()] == [
        *expected,
        "",
        "a",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_and_decodes_input_without_words(spark, tokenizer_file, rows):
    docs = documents_df(spark, rows)
    encoded_df = encode_texts(docs, compile_lexicon(docs, tokenizer_file))
    assert sorted(encoded_df.collect()) == [(doc_id, []) for doc_id, _ in rows]
    assert sorted(decode_ids(encoded_df, tokenizer_file).collect()) == [
        (doc_id, "") for doc_id, _ in rows
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        parse_tokenizer_definition(
            Path(tokenizer_path(queries.PACKING_TOKENIZER)).read_text(encoding="utf-8")
        )


def test_round_trip_report_hashes_token_ids_and_decoded_text(
    spark, corpus_dir, tokenizer
):
    expected = []
    for row in queries.table(spark, corpus_dir).collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(row.text))
        )
    assert sorted(queries.bpe_round_trips(spark, corpus_dir).collect()) == sorted(
        expected
    )
