"""Batched pre-tokenization and merging for byte-level BPE (Sennrich et al. 2016; Radford et al. 2019)."""

import heapq
import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from casewatch.llm.texts import flatten, concat_ranges, run_starts, to_binary_array

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Chunk size in bytes for splitting and merging, regardless of text or word length.
STEP_BYTES = 1024 * 1024
# Chunk size in bytes for heap-based merging of long words.
HEAP_THRESHOLD_BYTES = 4096

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
# The vocabulary represents printable Latin-1 bytes as themselves, and other bytes as code points starting at 256.
_PRINTABLE = list(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(code): byte
    for code, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 256)
}
# Words up to this size use vectorized merging, one merge per pass; longer ones are merged individually with a heap.
_SHORT_WORD_BYTES = 64
_MAX_CACHED_CHUNKS = 64


def parse_tokenizer_definition(
    definition: str,
) -> tuple[list[bytes], np.ndarray, dict[bytes, int]]:
    """Parse `tokenizers` JSON into the bytes of each token id, the merges (left, right, result) and the added tokens.

    Raises ValueError for anything but plain byte-level BPE.
    """
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    component_types = (
        model["type"],
        pre_tokenizer.get("type"),
        (spec["decoder"] or {}).get("type"),
    )
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
        len({token["normalized"] for token in added_tokens}) > 1,
    ]
    if (
        component_types != ("BPE", "ByteLevel", "ByteLevel")
        or any(unsupported_options)
        or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys()
    ):
        raise ValueError("The tokenizer is not a plain byte-level BPE.")
    vocab = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        token_bytes[token_id] = (
            bytes(map(_CHAR_TO_BYTE.get, token))
            if _CHAR_TO_BYTE.keys() >= set(token)
            else token.encode()
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    ).reshape(-1, 3)
    return (
        token_bytes,
        merges,
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


class WordSplitter:
    """Pre-tokenizes texts into words. BPE merges never cross word boundaries.

    A word is an added token, a contraction, or a run of letters, numbers, symbols or whitespace. The last character
    of a whitespace run is split off and, if it is a plain space, becomes the prefix of the following word.
    """

    def __init__(self, added_tokens: list[bytes]):
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or b"(?!)"
        )
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        # Maximum lookahead in bytes needed to find a word boundary: one added token plus four characters.
        self._reach = max(map(len, added_tokens), default=0) + 16

    def split(
        self, texts: pa.Array, chunk_bytes: int = STEP_BYTES
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield blocks of words from valid UTF-8 texts, each with the word indices at which a text starts.

        Trailing empty texts appear in no block. The last words of a chunk are deferred to the next, since their
        boundaries may depend on later bytes. If no word ends in a chunk, the next one resumes inside that word's run.
        """
        data, offsets = flatten(texts)
        start = scan_start = 0
        while start < len(data):
            end = _next_char_boundary(
                data, scan_start + max(chunk_bytes, 3 * self._reach)
            )
            bounds = scan_start + self._word_bounds(
                data[scan_start:end],
                np.unique(offsets.clip(scan_start, end)) - scan_start,
            )
            bounds = bounds if end == len(data) else bounds[bounds <= end - self._reach]
            if len(bounds) > 1:
                bounds[0] = start
                yield to_binary_array(data, bounds), np.searchsorted(
                    bounds, offsets[(offsets >= start) & (offsets < bounds[-1])]
                )
                start = scan_start = bounds[-1]
            else:
                scan_start = _next_char_boundary(data, end - 2 * self._reach)

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw_bytes = data.tobytes()
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        byte_spans = [
            match.span()
            for text_span in pairwise(offsets.tolist())
            for match in self._added.finditer(raw_bytes, *text_span)
        ]
        added_token_spans = np.searchsorted(
            char_starts, np.array(byte_spans, np.int64).reshape(-1, 2)
        )
        is_hard_boundary = np.zeros(len(char_starts), bool)
        is_hard_boundary[np.searchsorted(char_starts, offsets)] = is_hard_boundary[
            added_token_spans
        ] = True
        is_word_boundary = self._cuts(
            np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4"),
            is_hard_boundary,
        )
        for start, end in added_token_spans:
            is_word_boundary[start + 1 : end] = False
        return char_starts[is_word_boundary]

    def _cuts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classify(code_points)
        is_word_boundary = is_hard_boundary.copy()
        is_class_change = (classes[1:] != classes[:-1]) & ~is_hard_boundary[1:-1]
        is_word_boundary[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        is_word_boundary[:-2] |= is_class_change & (classes[:-1] == _SPACE)
        apostrophes = np.flatnonzero(is_word_boundary[:-1] & (code_points == ord("'")))
        for contraction in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(contraction[1:], 1):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            (
                is_word_boundary[starts + 1],
                is_word_boundary[starts + len(contraction)],
            ) = (False, True)
        return is_word_boundary

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's class. Unicode versions differ, so `tokenizers` classifies uncached characters."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[classes == _UNSEEN]).tolist():
            samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
            matches = (
                char_class
                for char_class, sample in samples.items()
                if len(pre_tokenize(sample + chr(code))) == 1
            )
            self._classes[code] = next(matches, _SPACE)
        return self._classes.take(code_points)


class BytePairMerger:
    """Merges the bytes of words into tokens, taking the lowest-ranked pair first and the leftmost on ties."""

    def __init__(
        self,
        token_bytes: list[bytes],
        merges: np.ndarray,
        heap_bytes: int = HEAP_THRESHOLD_BYTES,
    ):
        # Cache results so that identical chunks of a repetitive word, such as a line of dashes, are merged only once.
        self._heap_bytes, self._merge_stretch = heap_bytes, lru_cache(
            _MAX_CACHED_CHUNKS
        )(self._merge_alone)
        byte_to_id = {
            token: token_id
            for token_id, token in reversed(list(enumerate(token_bytes)))
            if len(token) == 1
        }
        self._byte_ids = np.array(
            [byte_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._never = len(merges)
        self._results = merges[:, 2].copy()
        self._rank_of = {
            left << 32 | right: rank
            for rank, (left, right, _) in enumerate(merges.tolist())
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (1 << 62, self._never)]
        ).T.copy()
        self._may_join = np.zeros((256, 256), bool)
        for left, right, _ in merges.tolist():
            self._may_join[token_bytes[left][-1], token_bytes[right][0]] = True

    def merge(self, words: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return the token ids of each word. Words are first split into segments between bytes that no merge joins."""
        data, offsets = flatten(words)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_start[offsets] = True
        # Each token id is stored at the position of its first byte; its other positions hold -1.
        tokens, start = self._byte_ids[data], 0
        while start < len(data):
            end = min(start + STEP_BYTES, len(data))
            end += is_start[end:].argmax()
            self._merge_pieces(
                data[start:end],
                tokens[start:end],
                np.flatnonzero(is_start[start : end + 1]),
            )
            start = end
        is_token = tokens >= 0
        return pa.ListArray.from_arrays(
            np.searchsorted(np.flatnonzero(is_token), offsets), tokens[is_token]
        )

    def _merge_pieces(
        self, data: np.ndarray, tokens: np.ndarray, starts: np.ndarray
    ) -> None:
        sizes = np.diff(starts)
        for segment in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
            span = slice(*starts[segment : segment + 2])
            self._merge_in_stretches(data[span], tokens[span])
        short_segments = np.flatnonzero(sizes <= _SHORT_WORD_BYTES)
        self._merge_side_by_side(
            tokens,
            concat_ranges(starts[short_segments], sizes[short_segments]),
            np.repeat(short_segments, sizes[short_segments]),
        )

    def _merge_in_stretches(self, data: np.ndarray, tokens: np.ndarray) -> None:
        """Merge in chunks that overlap the preceding tokens, widening the overlap until its first token is unchanged.

        Any two adjacent tokens then come from the same merge call, which makes the result exact: the first merge
        to join two of them in the full segment would also have joined them in that call.
        """
        for chunk_start in range(0, len(data), self._heap_bytes):
            start = chunk_start
            end = chunk_start + self._heap_bytes
            while True:
                start = max(
                    chunk_start
                    - 2 * (chunk_start - start)
                    - self._heap_bytes // 64
                    - 1,
                    0,
                )
                while tokens[start] < 0:
                    start -= 1
                merged = self._merge_stretch(data[start:end].tobytes())
                if start == 0 or merged[0] == tokens[start]:
                    break
            tokens[start:end] = merged

    def _merge_side_by_side(
        self, tokens: np.ndarray, positions: np.ndarray, segment_ids: np.ndarray
    ) -> None:
        ranks = np.empty(len(positions), np.int64)
        stale = np.arange(len(positions))
        while len(positions):
            ranks[stale] = self._never
            stale = stale[
                (stale + 1 < len(positions))
                & (segment_ids.take(stale + 1, mode="clip") == segment_ids[stale])
            ]
            pairs = (
                tokens[positions[stale]].astype(np.int64) << 32
                | tokens[positions[stale + 1]]
            )
            pair_idx = np.searchsorted(self._pairs, pairs)
            ranks[stale] = np.where(
                self._pairs[pair_idx] == pairs, self._ranks[pair_idx], self._never
            )

            segment_starts = run_starts(segment_ids)
            min_ranks, merge_idx = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(positions)), segment_starts
                ),
                1 << 32,
            )
            can_merge = min_ranks < self._never
            merge_idx = merge_idx[can_merge]
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._results[ranks[merge_idx]],
                -1,
            )
            active = np.repeat(
                can_merge, np.diff(segment_starts, append=len(positions))
            )
            changed = np.zeros(len(positions), bool)
            active[merge_idx + 1], changed[merge_idx], changed[merge_idx - 1] = (
                False,
                True,
                True,
            )
            positions = positions[active]
            segment_ids = segment_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(changed[active])

    def _merge_alone(self, stretch: bytes) -> array:
        tokens = array("i", self._byte_ids[np.frombuffer(stretch, np.uint8)].tobytes())
        size = len(stretch)
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))

        def get_heap_key(pos: int) -> int | None:
            is_pair = pos >= 0 and tokens[pos] >= 0 and next_pos[pos] < size
            rank = (
                self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if is_pair
                else None
            )
            return None if rank is None else rank << 32 | pos

        heap = sorted(key for key in map(get_heap_key, range(size)) if key is not None)
        while heap:
            rank, pos = divmod(min_key := heapq.heappop(heap), 1 << 32)
            if get_heap_key(pos) == min_key:
                tokens[pos], tokens[next_pos[pos]] = self._results[rank], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for key in (get_heap_key(prev_pos[pos]), get_heap_key(pos)):
                    if key is not None:
                        heapq.heappush(heap, key)
        return tokens


def _next_char_boundary(data: np.ndarray, pos: int) -> int:
    """Return the first offset at or after `pos` where a UTF-8 character starts, or the end of the data."""
    while pos < len(data) and data[pos] & 0xC0 == 0x80:
        pos += 1
    return min(pos, len(data))
