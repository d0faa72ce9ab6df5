"""Vectorized steps of passage deduplication that run on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest, xxh128_digest

from chainloom.llm.batches import (
    changes,
    expand_ranges,
    find_true_runs,
    iter_complete_groups,
)
from chainloom.llm.compact_windows import build_compact_windows, rehash_tokens

WINDOWS_SCHEMA = "signature long, doc_id long, window long, is_first boolean"
CHECKS_SCHEMA = (
    "doc_id long, first long, last long, source_id long, chunk long, skipped long,"
    " signature long, node long"
)
CHUNKS_SCHEMA = "source_id long, chunk long, tokens binary"
FINDINGS_SCHEMA = (
    "doc_id long, start int, end int, source_id long, similarity double, digest binary,"
    " signature long, node int, tokens binary, is_open binary"
)

# Token dtype used for comparisons, and the number of passage starts per fetched source chunk.
TOKEN_DTYPE = np.dtype("<u4")
_CHUNK_SIZE = 256
_TEXT_BATCH_SIZE = 128
_START_BATCH_SIZE = 4096
# Polynomial hash bases for shingles and token ranges. Any large odd numbers work.
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANGE_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds that define a duplicate passage and control near-duplicate recall.

    A passage is a candidate when at least `quorum` of its `hashes` min-hashes occurred earlier.
    With the defaults, recall is 97% for an isolated passage at the similarity threshold, and higher
    for longer or more similar duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    quorum: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words < 2**16
            and self.quorum <= self.hashes
        ):
            raise ValueError(
                "A shingle must fit in a passage, and the quorum in the hashes."
            )

    @property
    def width(self) -> int:
        """The number of tokens in a passage."""
        return self.min_words - self.shingle_words + 1

    def tokens(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of each shingle in the text, after lowercasing ASCII letters."""
        word_hashes = np.fromiter(map(xxh64_intdigest, text.lower().split()), np.uint64)
        tokens = word_hashes
        for offset in range(1, self.shingle_words):
            tokens = tokens[:-1] * _POSITION_HASH_MULTIPLIER + word_hashes[offset:]
        return tokens


def windows(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's compact windows, flagging its first window for each min-hash.

    The `window` column bit-packs the node (the min-hash token's position) with the distances back
    to the window's first and last passage start. A window whose passages all occur earlier in the
    same document is dropped, since they inherit the result of that earlier occurrence.
    """
    max_offset = search.width - 1
    for batch in batches:
        for batch_offset in range(0, len(batch), _TEXT_BATCH_SIZE):
            doc_ids, texts = batch.slice(batch_offset, _TEXT_BATCH_SIZE).columns
            doc_tokens = list(map(search.tokens, texts.to_pylist()))
            tokens = np.concatenate(doc_tokens)
            sizes = np.array(list(map(len, doc_tokens)))
            hash_range = _make_range_hasher(tokens)
            offsets = np.cumsum(sizes) - sizes
            for hashes in rehash_tokens(tokens, search.hashes):
                doc_idx, left, node, right, min_hash = build_compact_windows(
                    hashes, sizes, search.width
                )
                first_offset = np.minimum(node - left, max_offset)
                last_offset = np.maximum(node + max_offset - right, 0)
                node_pos = offsets[doc_idx] + node
                content_hash = hash_range(
                    node_pos - first_offset, node_pos - last_offset + search.width
                )
                columns = {
                    "signature": min_hash.view(np.int64),
                    "doc_id": doc_ids.take(doc_idx),
                    "window": node << 32 | first_offset << 16 | last_offset,
                    "is_first": _is_first_in_text(min_hash, doc_idx),
                }
                yield pa.record_batch(columns).filter(
                    _is_first_in_text(content_hash, doc_idx)
                )


def joined_intervals(
    search: PassageSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the previously seen min-hashes at each passage start and yield the checks to run.

    Two kinds of rows without a source are also emitted: intervals where all min-hashes were seen
    before, and, for each window whose min-hash has further candidates, the part that reaches the
    quorum along with its `signature` and `node`.
    """
    for links, doc_idx in iter_complete_groups(batches, ["doc_id"]):
        doc_ids, window, source_ids, source_window = (
            column.to_numpy() for column in links.columns[:4]
        )
        node = window >> 32
        first = node - (window >> 16 & 0xFFFF)
        end = node - (window & 0xFFFF) + 1
        # Sweep over all interval boundaries, ordered by document and then by position.
        boundaries, boundary_idx = np.unique(
            [doc_idx << 32 | first, doc_idx << 32 | end], return_inverse=True
        )
        opened, closed = (
            np.bincount(side, minlength=len(boundaries)) for side in boundary_idx
        )
        hit_counts = np.cumsum(opened - closed)

        cum_quorum = np.concatenate([[0], np.cumsum(hit_counts >= search.quorum)])
        has_quorum = cum_quorum[boundary_idx[1]] > cum_quorum[boundary_idx[0]]
        alignments = np.array(
            [doc_ids, source_ids, (source_window >> 32) - node, first, end - 1]
        )
        checks = _group_by_source_chunk(
            *alignments[:, has_quorum & (source_ids != doc_ids)]
        )
        yield checks

        low, high = boundaries[
            np.array(find_true_runs(hit_counts >= search.hashes), int).reshape(-1, 2).T
        ]
        run_doc_ids = doc_ids[changes(doc_idx)][low >> 32]
        pos_mask = 0xFFFFFFFF
        full_hit_columns = [
            run_doc_ids,
            low & pos_mask,
            (high & pos_mask) - 1,
            *[pa.nulls(len(low), pa.int64())] * 5,
        ]
        yield pa.record_batch(full_hit_columns, checks.schema)

        is_shared = has_quorum & links["signature"].is_valid().to_numpy(
            zero_copy_only=False
        )
        segments, (start_idx, end_idx) = (
            np.flatnonzero(hit_counts >= search.quorum),
            cum_quorum[boundary_idx[:, is_shared]],
        )
        low, high = (
            boundaries[[segments[start_idx], segments[end_idx - 1] + 1]] & pos_mask
        )
        shared_columns = [
            doc_ids[is_shared],
            low,
            high - 1,
            *[pa.nulls(len(low), pa.int64())] * 3,
        ]
        shared_columns += [links["signature"].filter(is_shared), node[is_shared]]
        yield pa.record_batch(shared_columns, checks.schema)


def source_chunks(
    search: PassageSearchConfig, sources: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the tokens of all passages that start in each requested chunk of a source document."""
    for doc_id, text, chunks in sources:
        tokens = search.tokens(text).astype(TOKEN_DTYPE)
        for chunk in chunks:
            yield doc_id, chunk, tokens[chunk * _CHUNK_SIZE :][
                : _CHUNK_SIZE + search.width - 1
            ].tobytes()


def findings(search: PassageSearchConfig, suspects: Iterator[tuple]) -> Iterator[tuple]:
    """Verify each candidate document and yield its duplicate spans.

    Also yield a digest of each unmatched passage whose min-hashes were all seen before, followed
    by the windows that still need comparing with the remaining candidates for their min-hash.
    """
    for doc_id, text, *columns in suspects:
        tokens = search.tokens(text)
        is_full_hit, is_matched, is_copy = np.zeros(
            (3, max(len(tokens) - search.width + 1, 0)), bool
        )
        query_tokens = tokens.astype(TOKEN_DTYPE)
        checks = []
        shared_windows = []
        for first, last, source_id, source_bytes, signature, node in zip(
            *columns, strict=True
        ):
            if signature is not None:
                shared_windows.append((first, last, signature, node))
            elif source_id is None:
                is_full_hit[first : last + 1] = True
            elif (
                size := min(
                    len(source_bytes) // TOKEN_DTYPE.itemsize, len(tokens) - first
                )
            ) >= search.width:
                checks.append(
                    (
                        source_id,
                        first,
                        size,
                        source_bytes[: size * TOKEN_DTYPE.itemsize],
                    )
                )
        first_occurrences = _find_first_occurrences(tokens, search.width)
        is_full_hit = is_full_hit[first_occurrences]
        if checks:
            matched_starts, copy_starts, spans = _compare_passages(
                search, query_tokens, first_occurrences, sorted(checks)
            )
            is_matched[matched_starts], is_copy[copy_starts] = True, True
            yield from ((doc_id, *span, *[None] * 5) for span in spans)
        for start in np.flatnonzero(is_full_hit & ~is_matched).tolist():
            digest = xxh128_digest(tokens[start : start + search.width])
            yield doc_id, start, start + search.min_words, None, 1.0, digest, *[
                None
            ] * 4
        for start, *window in _emit_shared_windows(
            search, query_tokens, ~is_matched, is_copy, shared_windows
        ):
            yield doc_id, start, *[None] * 4, *window


def jaccard(pairs: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of the token sets in `pairs[0]` and `pairs[1]`."""

    def count_distinct(passages: np.ndarray) -> np.ndarray:
        sorted_tokens = np.sort(passages, axis=-1)
        return 1 + (sorted_tokens[..., 1:] != sorted_tokens[..., :-1]).sum(axis=-1)

    union_size = count_distinct(np.hstack(pairs))
    return (count_distinct(pairs).sum(axis=0) - union_size) / union_size


def _emit_shared_windows(
    search: PassageSearchConfig,
    tokens: np.ndarray,
    is_unmatched: np.ndarray,
    is_copy: np.ndarray,
    shared_windows: list[tuple],
) -> Iterator[tuple]:
    """Yield each window with its tokens, plus per-start flags if any start is still unmatched.

    Exact duplicates are trimmed from both ends, since their source document already covers them.
    """
    unmatched_flags = is_unmatched.tobytes()
    copy_flags = is_copy.tobytes()
    for first, last, signature, node in shared_windows:
        first, last = copy_flags.find(0, first, last + 1), copy_flags.rfind(
            0, first, last + 1
        )
        if first >= 0:
            token_bytes = tokens[first : last + search.width].tobytes()
            flags = unmatched_flags[first : last + 1]
            yield first, signature, node, token_bytes, flags if 1 in flags else None


def _make_range_hasher(
    tokens: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a polynomial hash of each token range [start, end)."""
    powers = np.cumprod(np.full(len(tokens) + 1, _RANGE_HASH_MULTIPLIER))
    prefix_sums = np.cumulative_sum(tokens * powers[:-1], include_initial=True)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(tokens) - starts]
    )


def _is_first_in_text(values: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    is_first = np.empty(len(values), bool)
    is_first[order] = changes(values[order]) | changes(doc_idx[order])
    return is_first


def _find_first_occurrences(tokens: np.ndarray, width: int) -> np.ndarray:
    """Map each passage start to the first start of an identical passage in the same document."""
    starts = np.arange(len(tokens) - width + 1)
    passage_hashes = _make_range_hasher(tokens)(starts, starts + width)
    if changes(np.sort(passage_hashes)).all():
        return starts
    _, first_idx, inverse = np.unique(
        passage_hashes, return_index=True, return_inverse=True
    )
    return first_idx[inverse]


def _group_by_source_chunk(
    doc_ids: np.ndarray,
    source_ids: np.ndarray,
    shift: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> pa.RecordBatch:
    """Merge intervals into one check per document, source chunk and alignment shift."""
    low = np.maximum(first + shift, 0)
    high = last + shift
    chunk_counts = np.maximum(high // _CHUNK_SIZE - low // _CHUNK_SIZE + 1, 0)
    chunk = expand_ranges(low // _CHUNK_SIZE, chunk_counts)
    exploded = np.vstack(
        [
            np.repeat([low, high, doc_ids, source_ids, shift], chunk_counts, axis=1),
            chunk,
        ]
    )
    low, high, *group_keys = exploded[:, np.lexsort(exploded[2:])]
    group_starts = np.flatnonzero(np.any(list(map(changes, group_keys)), axis=0))
    doc_ids, source_ids, shift, chunk = (column[group_starts] for column in group_keys)
    low = np.maximum(np.minimum.reduceat(low, group_starts), chunk * _CHUNK_SIZE)
    high = np.minimum(
        np.maximum.reduceat(high, group_starts), (chunk + 1) * _CHUNK_SIZE - 1
    )
    query_columns = {"doc_id": doc_ids, "first": low - shift, "last": high - shift}
    source_columns = {
        "source_id": source_ids,
        "chunk": chunk,
        "skipped": low % _CHUNK_SIZE,
    }
    null_columns = dict.fromkeys(
        ["signature", "node"], pa.nulls(len(doc_ids), pa.int64())
    )
    return pa.record_batch(query_columns | source_columns | null_columns)


def _compare_passages(
    search: PassageSearchConfig,
    tokens: np.ndarray,
    first_occurrences: np.ndarray,
    checks: list[tuple],
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
    """Return a document's matched starts, exact-duplicate starts and duplicate word spans.

    The tokens of all checks are concatenated into aligned query and source arrays. A passage that
    repeats within the document inherits the match of its entry in `first_occurrences`.
    """
    *int_columns, source_bytes = zip(*checks, strict=True)
    source_ids, check_starts, sizes = np.array(int_columns)
    positions = expand_ranges(check_starts, sizes)
    counts = sizes - search.width + 1
    query_tokens = tokens[positions]
    source_tokens = np.frombuffer(b"".join(source_bytes), TOKEN_DTYPE)
    starts = expand_ranges(np.cumsum(sizes) - sizes, counts)
    cum_mismatches = np.append(0, np.cumsum(query_tokens != source_tokens))
    is_equal = cum_mismatches[starts + search.width] == cum_mismatches[starts]
    similarity = np.ones(len(starts))
    copy_starts = positions[starts[is_equal]]
    similarity[~is_equal] = _compute_similarities(
        query_tokens, source_tokens, starts[~is_equal], search.width
    )
    if not (is_similar := similarity >= search.similarity).any():
        return starts[is_similar], copy_starts, iter(())

    matches, pair_source_ids = np.flatnonzero(is_similar), np.repeat(source_ids, counts)
    matched_starts, first_match = positions[starts[matches]], np.full(
        len(first_occurrences), len(starts)
    )
    np.minimum.at(first_match, matched_starts, matches)
    is_matched = first_match < len(starts)
    repeat_starts = np.flatnonzero(is_matched[first_occurrences] & ~is_matched)
    matched_starts, matches = np.append(matched_starts, repeat_starts), np.append(
        matches, first_match[first_occurrences[repeat_starts]]
    )

    order = np.lexsort([matched_starts, pair_source_ids[matches]])
    matched_starts, matches = matched_starts[order], matches[order]
    has_gap = np.diff(matched_starts, prepend=0) > search.min_words
    boundaries = np.append(
        np.flatnonzero(changes(pair_source_ids[matches]) | has_gap), len(matched_starts)
    ).tolist()

    def find_shared_positions(idx: int) -> np.ndarray:
        passage = slice(starts[matches[idx]], starts[matches[idx]] + search.width)
        return matched_starts[idx] + np.flatnonzero(
            (query_tokens[passage, None] == source_tokens[passage]).any(axis=1)
        )

    def build_span(low: int, high: int) -> tuple:
        # Trim the span to the first and last shared token so that surrounding text is not removed.
        word_range = (
            find_shared_positions(low)[0],
            find_shared_positions(high - 1)[-1] + search.shingle_words,
        )
        return (
            *word_range,
            pair_source_ids[matches[low]],
            similarity[matches[low:high]].mean(),
        )

    return matched_starts, copy_starts, map(build_span, boundaries, boundaries[1:])


def _compute_similarities(
    query_tokens: np.ndarray, source_tokens: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the Jaccard similarity of the query and source passages at each start."""
    similarity = np.empty(len(starts))
    passages = sliding_window_view([query_tokens, source_tokens], width, axis=1)
    for offset in range(0, len(starts), _START_BATCH_SIZE):
        batch_slice = slice(offset, offset + _START_BATCH_SIZE)
        similarity[batch_slice] = jaccard(passages[:, starts[batch_slice]])
    return similarity
