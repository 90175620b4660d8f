"""Byte-level BPE encoding and decoding, with the corpus's frequent words compiled into a lexicon.

Spark counts the words in all texts. The most frequent are tokenized once and compiled, with their ids, into a
minimal transducer that executors memory-map. Encoding looks words up in the transducer and runs BPE merges only
on misses, so the ids match the `tokenizers` library regardless of the lexicon's contents.
"""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8

from casewatch import folders
from casewatch.llm.byte_pairs import (
    STEP_BYTES,
    BytePairMerger,
    WordSplitter,
    parse_tokenizer_definition,
)
from casewatch.llm.texts import flatten, cache_per_worker, split_batches_by_bytes, text
from casewatch.llm.transducer import Transducer, compile_transducer
from casewatch.sources import storage
from casewatch.workspace import materialize, new_folder

LEXICON_WORDS = 100_000
LEXICON_WORD_BYTES = 32

_IDS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class Lexicon:
    """A compiled transducer at `path` in shared storage, and the tokenizer it was built from."""

    tokenizer_file: str
    path: str


def compile_lexicon(
    docs: DataFrame,
    tokenizer_file: str,
    max_words: int = LEXICON_WORDS,
    output_dir: str | None = None,
) -> Lexicon:
    """Compile the `max_words` most frequent words of at most `LEXICON_WORD_BYTES` bytes into a new lexicon file.

    Ties are broken by byte order. Both limits bound the size of the single compile task and do not affect token
    ids. The file is written to `output_dir`, which defaults to the shared folder. If the corpus has no words, the
    lexicon contains only the added tokens.
    """
    token_bytes, merges, added_tokens = _rules(tokenizer_file)
    get_splitter = cache_per_worker(docs.sparkSession, WordSplitter, list(added_tokens))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in (
            block for batch in batches for block in get_splitter().split(batch["text"])
        ):
            counts = pa.record_batch(
                words.value_counts().flatten(), names=["word", "n"]
            )
            yield counts.filter(
                pc.less_equal(pc.binary_length(counts["word"]), LEXICON_WORD_BYTES)
            )

    def build_transducer(top_words: pa.Table) -> pa.Table:
        entries = dict(
            zip(
                top_words["word"].to_pylist(),
                BytePairMerger(token_bytes, merges)
                .merge(top_words["word"])
                .to_pylist(),
            )
        )
        return pa.table(
            {
                "file": [
                    compile_transducer(
                        entries
                        | {word: [token_id] for word, token_id in added_tokens.items()}
                    )
                ]
            }
        )

    counts = docs.select(_valid_utf8_bytes().alias("text")).mapInArrow(
        count_words, "word binary, n long"
    )
    top_words = _select_top_words(
        materialize(counts.groupBy("word").agg(F.sum("n").alias("n"))), max_words
    )
    compiled_rows = (
        top_words.groupBy().applyInArrow(build_transducer, "file binary").collect()
    )
    content = (
        compiled_rows[0].file
        if compiled_rows
        else compile_transducer(
            {word: [token_id] for word, token_id in added_tokens.items()}
        )
    )
    spark = docs.sparkSession
    path = folders.qualify_path(
        spark,
        f"{output_dir or new_folder(spark, 'lexicon')}/words-{uuid.uuid4().hex}.fst",
    )
    folders.write_bytes(spark, path, bytes(content))
    return Lexicon(tokenizer_file, path)


def encode_texts(
    docs: DataFrame, lexicon: Lexicon, decode_again: bool = False
) -> DataFrame:
    """Return doc_id and untruncated `token_ids`, matching `Tokenizer.encode(text, add_special_tokens=False)`.

    As in `tokenizers`, the literal text of a special token encodes to that token. With `decode_again`, the result
    also has the `decoded` column of `decode_ids`, using one Python worker per task instead of two.

    Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. Very long texts and words are
    encoded in chunks, so only their bytes and ids are held in memory in full. Duplicate rows are preserved, empty
    input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    rules = _rules(lexicon.tokenizer_file)
    if not _is_mounted(lexicon.path):
        spark.sparkContext.addFile(lexicon.path)
    get_encoder = cache_per_worker(spark, _Encoder, lexicon.path, *rules)
    get_decoder = cache_per_worker(spark, _Decoder, rules[0])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, STEP_BYTES // 2):
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": get_encoder().encode(batch["text"]),
                }
            )
            yield (
                encoded.append_column(
                    "decoded", get_decoder().decode(encoded["token_ids"])
                )
                if decode_again
                else encoded
            )

    output_schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return docs.select(
        col("doc_id").cast("long"), _valid_utf8_bytes().alias("text")
    ).mapInArrow(encode_batches, output_schema)


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id and `decoded`, matching `Tokenizer.decode(token_ids, skip_special_tokens=False)`.

    As in `tokenizers`, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are also skipped, so a
    null or empty list decodes to an empty string. Duplicate rows are preserved, and other columns are ignored.
    """
    get_decoder = cache_per_worker(df.sparkSession, _Decoder, _rules(tokenizer_file)[0])

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": get_decoder().decode(batch["token_ids"]),
                }
            )

    return df.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )


class _Encoder:
    def __init__(
        self,
        path: str,
        token_bytes: list[bytes],
        merges: np.ndarray,
        added_tokens: dict[bytes, int],
    ):
        self._splitter = WordSplitter(list(added_tokens))
        self._merger = BytePairMerger(token_bytes, merges)
        local_path = (
            storage.resolve_filesystem(path)[1]
            if _is_mounted(path)
            else SparkFiles.get(posixpath.basename(path))
        )
        self._lexicon = Transducer(local_path)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = [pa.array([], pa.int32())]
        offsets = []
        n_ids = 0
        for words, text_starts in self._splitter.split(texts):
            ids_by_word = self._encode_words(words)
            offsets.extend(n_ids + ids_by_word.offsets.to_numpy()[text_starts])
            ids.append(ids_by_word.flatten())
            n_ids += len(ids[-1])
        offsets.extend([n_ids] * (len(texts) + 1 - len(offsets)))
        return pa.ListArray.from_arrays(np.array(offsets), pa.concat_arrays(ids))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        is_known, word_indices, ids = self._lexicon.look_up(
            *flatten(dict_encoded.dictionary)
        )
        known_ids = _group_ids_by_word(word_indices, ids, len(is_known))
        merged_ids = self._merger.merge(dict_encoded.dictionary.filter(~is_known))
        positions = np.where(
            is_known,
            np.arange(len(known_ids)),
            len(known_ids) + np.cumsum(~is_known) - 1,
        )
        return pa.concat_arrays([known_ids, merged_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )


class _Decoder:
    def __init__(self, token_bytes: list[bytes]):
        # All unknown ids map to the trailing empty entry.
        self._spellings = pa.array([*token_bytes, b""], pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        list_starts = np.cumsum(sizes) - sizes
        buffer, text_offsets = bytearray(), []
        for chunk_start in range(0, len(ids), _IDS_PER_STEP):
            chunk = np.minimum(
                ids[chunk_start : chunk_start + _IDS_PER_STEP].astype(np.uint64),
                len(self._spellings) - 1,
            )
            data, offsets = flatten(self._spellings.take(chunk))
            text_offsets.extend(
                len(buffer)
                + offsets[
                    list_starts[
                        (list_starts >= chunk_start)
                        & (list_starts < chunk_start + len(chunk))
                    ]
                    - chunk_start
                ]
            )
            buffer += data.data
        text_offsets.extend([len(buffer)] * (len(id_lists) + 1 - len(text_offsets)))
        texts = (
            buffer[start:end].decode(errors="replace")
            for start, end in pairwise(text_offsets)
        )
        return pa.array(texts, pa.string(), size=len(id_lists))


def _select_top_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Return the `max_words` most frequent words, prefiltering by a minimum count taken from a histogram.

    A plain top-k would send `max_words` rows from every partition to a single task.
    """
    histogram = word_counts.groupBy("n").count()
    ranked = histogram.withColumn(
        "rank", F.sum("count").over(Window.orderBy(desc("n")))
    )
    min_count = ranked.filter(col("rank") >= max_words).agg(F.max("n")).first()[0] or 0
    return (
        word_counts.filter(col("n") >= min_count)
        .orderBy(desc("n"), "word")
        .limit(max_words)
    )


def _is_mounted(path: str) -> bool:
    """Return whether a shared file can be memory-mapped in place. Spark distributes other files to each executor."""
    return path.startswith("file:")


def _rules(tokenizer_file: str) -> tuple[list[bytes], np.ndarray, dict[bytes, int]]:
    return parse_tokenizer_definition(Path(tokenizer_file).read_text(encoding="utf-8"))


def _valid_utf8_bytes() -> Column:
    return make_valid_utf8(text()).cast("binary")


def _group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> pa.ListArray:
    """Group (word index, token id) pairs into one list per word, preserving the order of each word's ids."""
    order = np.argsort(word_indices, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices[order], np.arange(n_words + 1)),
        ids[order].astype(np.int32),
    )
