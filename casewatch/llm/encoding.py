"""Tokenization from a `tokenizers` definition file, with token ids cached per distinct word."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from casewatch.llm.texts import flatten, cache_per_worker, to_binary_array

# Texts are encoded in slices of this size to bound memory per task.
SLICE_BYTES = 2 * 1024 * 1024

# Word cache size limit: roughly one million words and their token ids.
_MEMORY_BYTES = 28 * 1024 * 1024
_MAX_CHUNKS = 64
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_CALL = 128
_SEPARATOR = b" ~"
# Synthetic text that covers every kind of word boundary.
_PROBE_TEXT = (
    "It's 42,5 % d'été.\nZwei  Wörter, a|b!\n\nx;y? -- 東京 \t ok.\n Σ end ".encode()
)


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_LETTER = _byte_class(string.ascii_letters.encode())
_PUNCTUATION = _byte_class(b".,!?;:#$%&*")
_GRAPHIC = _byte_class(bytes(range(0x21, 0x7F)))
# Leading bytes of UTF-8 characters that are never whitespace.
_VISIBLE = _GRAPHIC | _byte_class(bytes(chain(range(0xC3, 0xE1), range(0xE4, 0xF5))))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return a function that tasks call to get the encoder. Only the driver needs the tokenizer file."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )


class Encoder:
    """Encodes texts to the ids of `Tokenizer.encode(text, add_special_tokens=False)`, followed by `end_id`.

    Texts are split at boundaries where GPT-2-style pre-tokenizers also split, and only uncached words are
    tokenized. If splitting would change the tokenizer's output, whole texts are encoded instead.
    As with `encode`, a special token's literal text is encoded as that token.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = _WORD_CACHE_SCHEMA.empty_table()
        self.dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self._separator_ids = self._ids(_SEPARATOR)
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Special tokens are split off first, so they do not absorb the preceding space.
        self._word_starts = _VISIBLE & ~_byte_class(
            bytes(token[0] for token in added_tokens)
        )
        self._by_word = self._encodes_words_alone(added_tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts, and each text's start offset plus the final end offset."""
        data, offsets = flatten(texts)
        boundaries = (
            _find_word_boundaries(data, offsets, self._word_starts)
            if self._by_word
            else offsets
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten(
            self._recall(words.dictionary).take(words.indices), self.dtype
        )
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct words, encoding and caching any misses.

        The cache is an Arrow table, which takes a sixth of the memory of a dict.
        """
        cache = self._known
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_ids = chain.from_iterable(
            self._encode_words(batch.to_numpy(zero_copy_only=False))
            for batch in batches
        )
        new_ids_array = pa.array(new_ids, pa.binary())
        self._remember(pa.table([new_words, new_ids_array], _WORD_CACHE_SCHEMA))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays(
            [*cache["ids"].filter(word_indices.is_valid()).chunks, new_ids_array]
        ).take(order)

    def _remember(self, words: pa.Table) -> None:
        cache = pa.concat_tables([self._known, words])
        # Frequent words tend to be cached first, so evict the newest entries.
        if cache.nbytes > _MEMORY_BYTES:
            cache = cache[: len(cache) * 3 // 4]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > _MAX_CHUNKS else cache
        )

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words, batching those that start with a space or letter into one separator-delimited tokenizer call."""
        batchable = [
            word
            for word in words
            if self._by_word and (word[:1] == b" " or word[:1].isalpha())
        ]
        ids = self._ids(_SEPARATOR.join([*batchable, b""]))
        ends, ids_by_word = (
            np.flatnonzero(np.isin(ids, self._separator_ids)) * ids.itemsize,
            {},
        )
        if len(ends) == len(batchable):
            packed = ids.tobytes()
            starts = [0, *(ends + ids.itemsize).tolist()]
            ids_by_word = {
                word: packed[start:end]
                for word, start, end in zip(batchable, starts, ends.tolist())
            }
        return [
            ids_by_word[word] if word in ids_by_word else self._ids(word).tobytes()
            for word in words
        ]

    def _ids(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, self.dtype)

    def _encodes_words_alone(self, added_tokens: list[bytes]) -> bool:
        if len(self._separator_ids) != 1:
            return False
        probe = b" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        boundaries = _find_word_boundaries(
            np.frombuffer(probe, np.uint8), np.array([0, len(probe)]), self._word_starts
        )
        per_word_ids = np.concatenate(
            [
                self._ids(probe[start:end])
                for start, end in zip(boundaries, boundaries[1:])
            ]
        )
        separated_ids = np.concatenate([self._separator_ids, self._ids(b"word")])
        return np.array_equal(per_word_ids, self._ids(probe)) and np.array_equal(
            separated_ids, self._ids(_SEPARATOR + b"word")
        )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    These are text boundaries, spaces before a word, punctuation after a letter, and letters that start a line
    when the previous line ends in a visible ASCII character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    positions = positions[~is_boundary[positions + 1]]
    before = data[positions - 1]
    current = data[positions]
    after = data[positions + 1]
    is_boundary[
        positions[
            (current == ord(" ")) & word_starts[after]
            | _PUNCTUATION[current] & _LETTER[before]
        ]
    ] = True
    is_boundary[
        positions[(current == ord("\n")) & _GRAPHIC[before] & _LETTER[after]] + 1
    ] = True
    return np.flatnonzero(is_boundary)
