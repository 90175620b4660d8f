import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer, pre_tokenizers

from casewatch.errors import UnsafeOverwriteError
from casewatch.llm import encoding, queries, token_files
from casewatch.llm.encoding import Encoder, tokenizer_path
from casewatch.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.corpora import documents_df, normalize_rows, with_conflicting_columns

# Synthetic fragments that exercise every kind of token boundary when concatenated.
FRAGMENTS = [
    *"    \n\n\t\r.,!'~#aZé東😀7\u00a0\u2003\u0301\u0085\x1cΣ",
    "word",
    "'s",
    "'re",
    " ~",
    "<|endoftext|>",
]


def assert_encoding_matches_tokenizer(tokenizer: Tokenizer, n_batches: int) -> None:
    rng = random.Random(0)
    encoder = Encoder(tokenizer.to_str(), 2)
    for _ in range(n_batches):
        fragments = rng.sample(FRAGMENTS, 12)
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(10)
        ]
        ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 20_000)
    assert_encoding_matches_tokenizer(Tokenizer.from_file(tokenizer_path(name)), 1500)


def test_consecutive_spaces_are_not_split_when_tokenizer_merges_them():
    config = json.loads(
        Tokenizer.from_file(tokenizer_path(queries.FILE_TOKENIZER)).to_str()
    )
    config["model"]["vocab"]["ĠĠ"] = 50_257
    config["model"]["merges"].append(["Ġ", "Ġ"])
    assert_encoding_matches_tokenizer(Tokenizer.from_str(json.dumps(config)), 300)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_encoding_matches_tokenizer(tokenizer, 50)


def test_round_trip_returns_all_rows_in_doc_id_order(spark, mixed_rows, tmp_path):
    path = tokenizer_path(queries.FILE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    write_token_files(
        with_conflicting_columns(documents_df(spark, mixed_rows)),
        str(tmp_path),
        path,
        2,
        n_shards=5,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]

    expected = [
        (i, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for i, text in mixed_rows
    ]
    assert normalize_rows(actual) == normalize_rows(expected)
    assert [row.doc_id for row in rows] == sorted(
        i for i, _ in mixed_rows if i is not None
    ) + [None] * 3
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shards = pq.read_table(tmp_path / "index").sort_by("position").to_pylist()
    memmaps = [
        np.memmap(tmp_path / f"{shard['shard']}.tokens", "<u2", "r") for shard in shards
    ]
    assert len(shards) > 1
    assert np.concatenate(memmaps).tolist() == [
        token for _, ids in actual for token in ids
    ]
    assert (
        Shard(tmp_path.as_uri(), shards[0]["shard"], shards[0]["dtype"])[1].tolist()
        == actual[1][1]
    )


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    write_shard = token_files._write_shard

    def write_and_fail_once(*args) -> dict:
        shard = write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return shard

    monkeypatch.setattr(token_files, "_write_shard", write_and_fail_once)
    write_token_files(
        documents_df(spark, [(1, ""), (2, "")]),
        str(tmp_path),
        tokenizer_path(queries.FILE_TOKENIZER),
        2,
        1,
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert [row[:3] for row in read_token_files(spark, str(tmp_path)).collect()] == [
        (1, 0, 1),
        (2, 1, 1),
    ]


def test_large_token_ids_use_four_bytes_and_overwrite_is_rejected(spark, tmp_path):
    path = tokenizer_path(queries.FILE_TOKENIZER)
    docs = documents_df(spark, [(1, "")])
    write_token_files(docs, str(tmp_path), path, 70_000)
    assert read_token_files(spark, str(tmp_path)).collect() == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ]
    with pytest.raises(UnsafeOverwriteError):
        write_token_files(docs, str(tmp_path), path, 2)


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(
        documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(queries.FILE_TOKENIZER),
        2,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_report_includes_checksum_per_document(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected, start = [], 0
    for row in queries.table(spark, data_dir).orderBy("doc_id").collect():
        ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_contents(spark, data_dir).collect()) == expected
