"""Search all earlier windows with the same min-hash when a passage does not match the first one.

Windows are shuffled by min-hash along with their tokens, and candidates are pruned by prefix
filtering: a similar passage can miss only a few of the query's tokens, so it must contain one of
the rarest. Only windows containing those tokens are compared, earliest first, until one matches.
This loses no matches and avoids an all-pairs comparison for common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import changes, expand_ranges, iter_complete_groups
from chainloom.llm.passage_steps import TOKEN_DTYPE, PassageSearchConfig, jaccard
from chainloom.operators.joins import lookup_join

_MATCHES_SCHEMA = "doc_id long, first long, source_id long, tokens binary"
_CELL_KEY = ("signature", "asking", "holding")
_BLOCK_WINDOWS = 4096
_START_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 32768


def find_earliest_matches(windows: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the `source_id` and `tokens` of the earliest match for each unmatched start (`first`).

    To limit skew, the windows of a frequent min-hash are hashed into blocks. Each pair of a query
    block (`asking`) and a candidate block (`holding`) forms a cell that is searched independently.
    """
    block_counts = (
        windows.groupBy("signature")
        .agg(
            F.ceil(F.count("*") / _BLOCK_WINDOWS).alias("blocks"),
            F.min("doc_id").alias("earliest"),
            F.max(F.when(F.isnotnull("is_open"), F.col("doc_id"))).alias("latest"),
        )
        .filter("earliest < latest")
        .select("signature", "blocks")
    )
    block = F.col("block")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    candidate_cells = F.transform(
        all_blocks,
        lambda other: F.struct(other.alias("asking"), block.alias("holding")),
    )
    query_cells = F.transform(
        all_blocks,
        lambda other: F.struct(block.alias("asking"), other.alias("holding")),
    )
    cells = F.when(F.isnull("is_open"), candidate_cells).otherwise(
        F.array_union(candidate_cells, query_cells)
    )
    return (
        lookup_join(windows, block_counts, ["signature"], "inner")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", "node"), "blocks"))
        .select(
            "signature",
            "doc_id",
            "start",
            "node",
            "tokens",
            "is_open",
            block,
            F.inline(cells),
        )
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "doc_id", "start", "tokens")
        .mapInArrow(partial(_match_batches, search), _MATCHES_SCHEMA)
        .groupBy("doc_id", "first")
        .agg(F.min(F.struct("source_id", "tokens")).alias("match"))
        .select("doc_id", "first", "match.*")
    )


def _match_batches(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, cell_ids in iter_complete_groups(batches, _CELL_KEY):
        yield from _CellBatch(search, rows, cell_ids).matches()


class _CellBatch:
    """The windows of a batch of cells, sorted by `doc_id` per cell, with tokens concatenated."""

    def __init__(
        self, search: PassageSearchConfig, rows: pa.RecordBatch, cell_ids: np.ndarray
    ):
        self.search = search
        self.rows = rows
        self.cell = cell_ids
        self.ids = rows["doc_id"].to_numpy()
        self.firsts = rows["start"].to_numpy()
        token_bytes = rows["tokens"].to_pylist()
        self.tokens = np.frombuffer(b"".join(token_bytes), TOKEN_DTYPE)
        self.passages = sliding_window_view(self.tokens, search.width)
        self.sizes = np.array(list(map(len, token_bytes))) // TOKEN_DTYPE.itemsize
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.nodes = self.offsets + rows["node"].to_numpy() - self.firsts
        self.window = np.repeat(np.arange(len(rows)), self.sizes)

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the earliest match for each unmatched start in each of two candidate groups.

        Passages in a window with repeated tokens have fewer distinct tokens, so they can miss more
        of the query's and still match. These windows are searched separately so that they do not
        loosen the prefix filter bound for the rest.
        """
        width = self.search.width
        keys = self.cell[self.window] << 32 | self.tokens
        order = np.argsort(keys, kind="stable")
        window_idx = self.window[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        is_new_key = changes(keys[order])
        is_new_doc = is_new_key | changes(self.ids[window_idx])
        is_new_window = is_new_key | changes(window_idx)
        key_start, doc_start = (
            np.flatnonzero(is_new)[np.cumsum(is_new) - 1][rank]
            for is_new in (is_new_key, is_new_doc)
        )
        has_repeats = (
            np.bincount(window_idx[~is_new_window], minlength=len(self.ids)) > 0
        )
        query_starts = self._open_starts()
        is_candidate = self._distinct_holders()
        for in_group, min_distinct in (
            (is_candidate & ~has_repeats, width),
            (is_candidate & has_repeats, 1),
        ):
            is_indexed = is_new_window & in_group[window_idx]
            posting_offsets = np.cumulative_sum(is_indexed, include_initial=True)
            # For each position, postings[low:high] lists earlier documents' windows with its token.
            postings = window_idx[is_indexed]
            low = posting_offsets[key_start]
            high = posting_offsets[doc_start]
            cum_unseen = np.cumulative_sum(
                (low == high) & is_new_window[rank], include_initial=True
            )
            max_overlap = width - (
                cum_unseen[query_starts + width] - cum_unseen[query_starts]
            )
            viable_starts = query_starts[max_overlap / width >= self.search.similarity]
            for offset in range(0, len(viable_starts), _START_BATCH_SIZE):
                starts = viable_starts[offset : offset + _START_BATCH_SIZE]
                query_idx, positions = self._rarest(starts, low, high, min_distinct)
                yield self._earliest(
                    starts, query_idx, postings, low[positions], high[positions]
                )

    def _open_starts(self) -> np.ndarray:
        is_query = self.rows["block"].to_numpy() == self.rows["asking"].to_numpy()
        is_query &= self.rows["is_open"].is_valid().to_numpy(zero_copy_only=False)
        is_unmatched = np.frombuffer(
            b"".join(self.rows["is_open"].filter(is_query).to_pylist()), bool
        )
        return expand_ranges(
            self.offsets[is_query], self.sizes[is_query] - self.search.width + 1
        )[is_unmatched]

    def _distinct_holders(self) -> np.ndarray:
        """Return a mask that keeps the first candidate window per cell, content and node offset."""
        candidates = np.flatnonzero(
            self.rows["block"].to_numpy() == self.rows["holding"].to_numpy()
        )
        content_ids = self.rows["tokens"].dictionary_encode().indices.to_numpy()
        dedup_keys = np.array([self.cell, content_ids, self.nodes - self.offsets])[
            :, candidates
        ]
        order = np.lexsort(dedup_keys)
        is_first = np.zeros(len(self.ids), bool)
        is_first[candidates[order]] = np.any(
            list(map(changes, dedup_keys[:, order])), axis=0
        )
        return is_first

    def _rarest(
        self, starts: np.ndarray, low: np.ndarray, high: np.ndarray, min_distinct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and positions of each query's prefix (its rarest tokens).

        A similar passage with at least `min_distinct` distinct tokens must contain one of them.
        """
        positions = starts[:, None] + np.arange(self.search.width)
        frequency_keys = (high[positions] - low[positions]) << 32 | self.tokens[
            positions
        ]
        positions = starts[:, None] + np.argsort(frequency_keys, axis=1)
        is_new_token = np.diff(np.sort(frequency_keys, axis=1), prepend=-1) > 0
        num_missing = np.cumsum(is_new_token, axis=1) - 1
        max_overlap = num_missing[:, -1:] + 1 - num_missing
        max_similarity = max_overlap / (
            np.maximum(max_overlap, min_distinct) + num_missing
        )
        in_prefix = (
            is_new_token
            & (max_similarity >= self.search.similarity)
            & (low[positions] < high[positions])
        )
        return np.nonzero(in_prefix)[0], positions[in_prefix]

    def _earliest(
        self,
        starts: np.ndarray,
        query_idx: np.ndarray,
        postings: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> pa.RecordBatch:
        """Scan each posting list in growing steps until it can no longer yield an earlier match."""
        best = np.full(len(starts), len(self.tokens))
        step = 1
        node_offsets = starts - self.nodes[self.window[starts]]
        while len(query_idx):
            counts = np.minimum(high - low, step)
            queries = np.repeat(query_idx, counts)
            candidates = postings[expand_ranges(low, counts)]
            source_starts = self.nodes[candidates] + node_offsets[queries]
            relative_starts = source_starts - self.offsets[candidates]
            in_bounds = (relative_starts >= 0) & (
                relative_starts + self.search.width <= self.sizes[candidates]
            )
            queries, source_starts = np.divmod(
                np.unique(queries[in_bounds] << 32 | source_starts[in_bounds]), 1 << 32
            )
            is_similar = (
                jaccard(self.passages[[starts[queries], source_starts]])
                >= self.search.similarity
            )
            np.minimum.at(best, queries[is_similar], source_starts[is_similar])
            low = low + counts
            active = np.flatnonzero(low < high)
            active = active[
                self.offsets[postings[low[active]]] < best[query_idx[active]]
            ]
            query_idx = query_idx[active]
            low = low[active]
            high = high[active]
            step = min(2 * step, _PAIR_BATCH_SIZE // (len(query_idx) + 1) + 1)
        has_match = best < len(self.tokens)
        starts, best = starts[has_match], best[has_match]
        query_windows = self.window[starts]
        columns = {
            "doc_id": self.ids[query_windows],
            "first": starts - self.offsets[query_windows] + self.firsts[query_windows],
            "source_id": self.ids[self.window[best]],
            "tokens": pa.array(
                map(np.ndarray.tobytes, self.passages[best]), pa.binary()
            ),
        }
        return pa.record_batch(columns)
