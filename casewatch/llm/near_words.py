"""Find all word pairs at edit distance one, using k-d trees over letter-count vectors.

A substitution changes a word's count vector by an L1 distance of two (one count increases and another decreases),
and a deletion changes it by one. Words of each length are therefore indexed in a k-d tree, which is queried with
words of the same length and words one letter longer.

Spark builds and traverses the upper levels of the trees until each *cell* fits in a task. The task builds the
lower levels, prunes by bounding box, and verifies the letter order of each candidate. Anagrams map to the same
point and are never compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    pmod,
    replace,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from casewatch.llm.kd_tree import KdTree
from casewatch.llm.texts import concat_ranges, run_starts
from casewatch.workspace import broadcast_if_small, materialize

CELL_WORDS = 40_000

_CELL_KEYS = ["size", "path"]
# How a word was routed to a cell. A _RESIDENT lies in the cell's bounding box; the others only query the cell.
# A query can cross a splitting plane to the side with one letter fewer, then another to a side with one letter
# more. _LONGER words cannot make the second crossing.
_RESIDENT, _ONE_LESS, _LONGER, _AT_LIMIT = range(4)
# Target number of letters per tile for each role, as a multiple of the cell's word limit.
_TILE_LETTERS = {"resident": 16, "searching": 48}
_LETTERS_PER_STEP = 1 << 21


def find_one_edit_pairs(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Return the pairs of distinct `words` (word, n) that differ by one inserted, deleted or substituted code point.

    Each pair appears once, as word, n, other and other_n. `cell_words` affects only partitioning, not the result.
    """
    size = F.length("word")
    root_cells = array(struct(size, lit(_RESIDENT)), struct(size - 1, lit(_LONGER)))
    assignments = words.select("word", "n", lit(""), inline(root_cells)).toDF(
        "word", "n", "path", "size", "way"
    )
    while (planes := _find_splitting_planes(assignments, cell_words)) is not None:
        assignments = materialize(_assign_child_cells(assignments, planes))
    tiles = _tile_oversized_cells(assignments, cell_words).groupBy(
        *_CELL_KEYS, "resident_tile", "searching_tile"
    )
    return tiles.applyInArrow(
        _search_tile, "word string, n long, other string, other_n long"
    )


def _letter_count() -> Column:
    return F.length("word") - F.length(replace("word", "letter"))


def _find_splitting_planes(assignments: DataFrame, cell_words: int) -> DataFrame | None:
    """Return each oversized cell's most balanced split (`letter`, threshold `least`), or None if none is worthwhile."""
    residents = assignments.filter(col("way") == _RESIDENT)
    oversized = (
        residents.groupBy(_CELL_KEYS)
        .agg(count("*").alias("n_words"))
        .filter(col("n_words") > cell_words)
    )
    oversized_rows = residents.join(
        broadcast_if_small(materialize(oversized)), _CELL_KEYS
    )
    letters = oversized_rows.withColumn(
        "letter", explode_outer(array_distinct(split("word", "")))
    )
    planes = letters.withColumn(
        "least", explode_outer(sequence(lit(1), _letter_count()))
    )
    split_counts = planes.groupBy(*_CELL_KEYS, "n_words", "letter", "least").count()
    smaller_side = least("count", col("n_words") - col("count"))
    plane = F.max(struct(smaller_side, "letter", "least")).alias("plane")
    best_splits = (
        split_counts.filter(8 * smaller_side >= cell_words)
        .groupBy(_CELL_KEYS)
        .agg(plane)
    )
    selected_planes = materialize(
        best_splits.select(*_CELL_KEYS, "plane.letter", "plane.least")
    )
    return (
        broadcast_if_small(selected_planes, n_planes)
        if (n_planes := selected_planes.count())
        else None
    )


def _assign_child_cells(assignments: DataFrame, planes: DataFrame) -> DataFrame:
    """Route each word to its child cell, and replicate it to the sibling cell if that is within one edit.

    For two words of equal length, the one above the first plane that separates them acts as the query.
    """
    route = col("way")
    signed_distance = col("height")
    downward_route = when(route == _RESIDENT, _ONE_LESS).when(
        route == _LONGER, _AT_LIMIT
    )
    route_below = when(signed_distance < 0, route).when(
        signed_distance == 0, downward_route
    )
    route_above = when(signed_distance >= 0, route).when(
        (signed_distance == -1) & (route == _ONE_LESS), _AT_LIMIT
    )
    routes = {
        "": when(signed_distance.isNull(), route),
        "0": route_below,
        "1": route_above,
    }
    children = array(
        *(
            struct(concat("path", lit(side)), next_route)
            for side, next_route in routes.items()
        )
    )
    joined = assignments.join(planes, _CELL_KEYS, "left").withColumn(
        "height", _letter_count() - col("least")
    )
    return (
        joined.select("word", "n", "size", inline(children))
        .toDF("word", "n", "size", "path", "way")
        .dropna()
    )


def _tile_oversized_cells(assignments: DataFrame, cell_words: int) -> DataFrame:
    """Partition skewed cells that no plane could split (e.g. many anagrams) into a grid of resident and query tiles."""
    roles = when(col("way") == _RESIDENT, lit(list(_TILE_LETTERS))).otherwise(
        lit(["searching"])
    )
    rows = assignments.withColumn("role", explode(roles))

    def count_tiles(role: str) -> Column:
        n_letters = when(col("role") == role, F.length("word") + 1)
        target_tiles = ceil(F.sum(n_letters) / (_TILE_LETTERS[role] * cell_words))
        return least(count(n_letters), target_tiles).alias(f"n_{role}")

    # Skip single-word cells (typical for very long words), since they cannot produce a pair.
    grids = rows.groupBy(_CELL_KEYS).agg(
        *map(count_tiles, _TILE_LETTERS),
        expr("count_if(role = 'searching') AS n_words"),
    )
    rows = rows.join(
        broadcast_if_small(materialize(grids.filter("n_resident > 0 AND n_words > 1"))),
        _CELL_KEYS,
    )
    for role in _TILE_LETTERS:
        tile_id = pmod(xxhash64("word"), f"n_{role}")
        all_tile_ids = sequence(lit(0), col(f"n_{role}") - 1)
        rows = rows.withColumn(
            f"{role}_tile",
            explode(when(col("role") == role, array(tile_id)).otherwise(all_tile_ids)),
        )
    flags = expr("role = 'resident' AS is_resident"), (col("way") == _RESIDENT).alias(
        "is_at_home"
    )
    return rows.select(
        *_CELL_KEYS,
        "resident_tile",
        "searching_tile",
        "word",
        "n",
        *flags,
        F.length("word").alias("length"),
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    is_resident, is_in_own_cell, lengths = (
        tile[name].to_numpy() for name in ("is_resident", "is_at_home", "length")
    )
    code_points = np.frombuffer(
        "".join(tile["word"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    alphabet, letters = np.unique(np.append(code_points, 0), return_inverse=True)
    starts, letters = np.cumsum(lengths) - lengths, letters.astype(
        np.min_scalar_type(len(alphabet))
    )

    def build_word_matrix(rows: np.ndarray) -> _WordMatrix:
        matrix = letters[concat_ranges(starts[rows], lengths[rows])].reshape(
            len(rows), lengths[rows[0]]
        )
        return _WordMatrix(matrix, len(alphabet))

    pair_batches = [np.empty((2, 0), np.int64)]
    resident_rows = np.flatnonzero(is_resident)
    if len(resident_rows):
        index = _TileIndex(build_word_matrix(resident_rows))
        for length in np.unique(lengths[~is_resident]):
            query_rows = np.flatnonzero(~is_resident & (lengths == length))
            for query_ids, neighbor_ids, is_ascending in index.neighbours(
                build_word_matrix(query_rows)
            ):
                # Residents of the same cell match in both directions; deduplicate by substituted letter order.
                pairs = np.stack([query_rows[query_ids], resident_rows[neighbor_ids]])
                pair_batches.append(pairs[:, is_ascending | ~is_in_own_cell[pairs[0]]])
    left, right = (
        tile.select(["word", "n"]).take(side)
        for side in np.concatenate(pair_batches, axis=1)
    )
    return pa.table(
        left.columns + right.columns, names=["word", "n", "other", "other_n"]
    )


class _WordMatrix:
    """Equal-length words stored as rows of `letters`, with their distinct letter-count `vectors`."""

    def __init__(self, letters: np.ndarray, alphabet_size: int):
        self.letters = letters
        _, unique_rows, vector_ids, self._sizes = np.unique_all(
            _as_bytes(np.sort(letters))
        )
        self._by_vector, self._firsts = (
            np.argsort(vector_ids),
            np.cumsum(self._sizes) - self._sizes,
        )
        self.vectors = np.zeros(
            (len(unique_rows), alphabet_size), np.min_scalar_type(-letters.shape[1] - 2)
        )
        np.add.at(
            self.vectors,
            (np.arange(len(unique_rows))[:, None], letters[unique_rows]),
            1,
        )

    def words_of(
        self, vector_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (position in `vector_ids`, index of a word with that vector)."""
        sizes = self._sizes[vector_ids]
        batch_ids = (
            (np.cumsum(sizes) - sizes) * self.letters.shape[1] // _LETTERS_PER_STEP
        )
        for batch in np.split(np.arange(len(vector_ids)), run_starts(batch_ids)[1:]):
            yield np.repeat(batch, sizes[batch]), self._by_vector[
                concat_ranges(self._firsts[vector_ids[batch]], sizes[batch])
            ]


class _TileIndex:
    """An index of a tile's resident words: a k-d tree of their count vectors, plus order-sensitive checksums."""

    def __init__(self, residents: _WordMatrix):
        self._residents = residents
        self._tree = KdTree(residents.vectors)
        self._weights = np.random.default_rng(0).integers(
            1 << 64, size=residents.letters.shape[1], dtype=np.uint64
        )
        checksums = residents.letters @ self._weights
        self._by_checksum = np.argsort(checksums)
        self._checksums = checksums[self._by_checksum]

    def neighbours(
        self, queries: _WordMatrix
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query row, resident one edit away, whether the added letter sorts after the removed one).

        The difference between neighboring vectors identifies both letters, so only the edit position is searched.
        """
        letters, weights = queries.letters, self._weights
        is_longer = letters.shape[1] > len(weights)
        checksums = (
            _deletion_checksums(letters, weights) if is_longer else letters @ weights
        )
        for query_ids, neighbor_ids in self._tree.search(
            queries.vectors, 1, 0 if is_longer else 1
        ):
            differences = (
                queries.vectors[query_ids] - self._residents.vectors[neighbor_ids]
            )
            is_different = differences.any(axis=1)
            removed = differences[is_different].argmax(axis=1)
            added = differences[is_different].argmin(axis=1)
            for pairs, rows in queries.words_of(query_ids[is_different]):
                candidates, positions = np.nonzero(
                    letters.take(rows, axis=0) == removed[pairs, None]
                )
                pairs, rows = pairs[candidates], rows[candidates]
                if is_longer:
                    # Deleting any letter of a repeated run gives the same word, so only try the first.
                    is_first = (positions == 0) | (
                        letters[rows, positions - 1] != removed[pairs]
                    )
                    pairs, rows, target_checksums = (
                        pairs[is_first],
                        rows[is_first],
                        checksums[rows, positions][is_first],
                    )
                else:
                    target_checksums = (
                        checksums[rows]
                        + (added - removed).astype(np.uint64)[pairs]
                        * weights[positions]
                    )
                hits, resident_rows = self._with_checksum(target_checksums)
                is_match = _is_one_edit(
                    letters[rows[hits]], self._residents.letters[resident_rows]
                )
                yield rows[hits][is_match], resident_rows[is_match], (removed < added)[
                    pairs[hits]
                ][is_match]

    def _with_checksum(
        self, target_checksums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._checksums, target_checksums)
        hits = np.flatnonzero(
            self._checksums.take(starts, mode="clip") == target_checksums
        )
        sizes = (
            np.searchsorted(self._checksums, target_checksums[hits], "right")
            - starts[hits]
        )
        return (
            np.repeat(hits, sizes),
            self._by_checksum[concat_ranges(starts[hits], sizes)],
        )


def _as_bytes(rows: np.ndarray) -> np.ndarray:
    """Pack each row into a single binary value. The padding column gives empty words a nonzero width."""
    padded = np.pad(rows, ((0, 0), (0, 1)))
    return padded.view(f"V{padded.strides[0]}").ravel()


def _deletion_checksums(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each word and position, compute the checksum of the word with that letter deleted."""
    sums = np.empty(letters.shape, np.uint64)
    sums[:, 0], sums[:, 1:] = (
        letters[:, 1:] @ weights,
        letters[:, :-1] * weights - letters[:, 1:] * weights,
    )
    return sums.cumsum(axis=1, out=sums)


def _is_one_edit(words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check whether each word differs from its candidate by one substitution or, if it is longer, one deletion."""
    if words.shape == candidates.shape:
        return (words != candidates).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(words[:, :-1] == candidates, axis=1)
    return (in_common_prefix | (words[:, 1:] == candidates)).all(axis=1)
