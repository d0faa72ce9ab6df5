"""Main text extraction from web pages by removing each host's template boilerplate.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings
shared by distinct pages. A token is a word combined with its path in the markup. The part of a
page with the most unique text is its body, and blocks covered by shared substrings are removed
from it.

Repetition alone is not a sufficient signal: a host may have a single page, reader comments are
unique, and an article may be republished or contain widely used quotes. Elements that the markup
identifies as boilerplate are therefore never chosen as the body, and a shared paragraph among the
body's unique ones is removed only if it appears on a large fraction of the host's pages.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, replace
from itertools import chain, dropwhile
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainloom.llm import slice_counts
from chainloom.llm.batches import make_row_udf
from chainloom.llm.html_blocks import TextBlock, parse_text_blocks
from chainloom.llm.slice_counts import PACKET_SCHEMA, SLICE_KEY
from chainloom.llm.suffix_array import Substrings
from chainloom.llm.texts import utf8
from chainloom.operators.joins import lookup_join
from chainloom.session import get_shuffle_partitions

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_PAGE_BYTES = 256
# Estimated bytes of HTML per word. A poor estimate increases shuffle size but does not affect results.
_WORD_BYTES = 8
# Minimum text weight of a candidate body area, as a fraction of the highest area weight.
_MIN_AREA_WEIGHT_RATIO = 0.2


class _ScoredBlock(NamedTuple):
    """A text block with its support: the number and fraction of the host's pages that share it."""

    block: TextBlock
    pages: int
    share: float

    @property
    def weight(self) -> float:
        """Text length, discounted mildly for a few duplicates and heavily for template text."""
        other_pages_share = self.share * (1 - 1 / self.pages)
        return (
            0
            if self.block.is_link
            else len(self.block.text) * (1 - other_pages_share) / self.pages**0.5
        )


@dataclass(frozen=True)
class Extraction:
    """Thresholds for classifying text as shared or as template boilerplate.

    A block's support is the number of pages that cover `covered_share` of its words with substrings
    of at least `min_tokens` words. Even among unique paragraphs, a block is template if its support
    is at least `min_pages` and at least `template_share` of the host's pages. At the start and end
    of a body that is not marked up as an article, `margin_share` is sufficient.

    A host with more than `slice_bytes` of HTML is hash-partitioned into slices of that size. Each
    slice builds a suffix array of its pages, and the page counts of equal substrings are summed
    across slices, so the slice size bounds task memory without affecting the result.
    """

    min_tokens: int = 6
    covered_share: float = 0.8
    min_pages: int = 5
    template_share: float = 0.8
    margin_share: float = 0.4
    slice_bytes: int = 4 << 20


def extract_main_text(pages: DataFrame, config: Extraction = Extraction()) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, with blocks joined by a single space.

    The full `html` is parsed, even if long or malformed; a null page or one without a body yields
    empty text. Pages whose URL is null or has no host are grouped as one host. Every row is
    returned, including duplicates and rows with null ids, and duplicate pages do not cause each
    other's text to be removed. Ties between candidate bodies go to the first. Other columns are
    ignored, and empty input returns no rows.
    """
    keyed_pages = pages.select(
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")).alias(
            "host"
        ),
        F.struct("page_id", "url").alias("page"),
        utf8("html").alias("html"),
    )
    host_bytes = F.sum(F.length("html") + _PAGE_BYTES)
    host_stats = keyed_pages.groupBy("host").agg(
        F.ceil(host_bytes / config.slice_bytes).alias("slices"),
        F.count("*").alias("host_pages"),
    )
    slice_id = F.pmod(F.xxhash64("page", "html"), F.coalesce("slices", F.lit(1)))
    blocks = make_row_udf(_serialize_blocks, "binary")("html").alias("blocks")
    # All three passes below reuse this shuffle, so each page is parsed and shuffled only once.
    slices = (
        lookup_join(keyed_pages, host_stats.filter(F.col("slices") > 1), ["host"])
        .select("host", slice_id.alias("slice"), "slices", "host_pages", "page", blocks)
        .repartition(get_shuffle_partitions(pages.sparkSession), *SLICE_KEY)
        .groupBy(*SLICE_KEY)
    )
    truncated_keys = slices.applyInArrow(
        lambda slice_rows: _emit_truncated_keys(slice_rows, config), PACKET_SCHEMA
    )
    candidate_keys = slices.cogroup(
        slice_counts.aggregate_count_packets(truncated_keys)
    ).applyInArrow(
        lambda slice_rows, totals: _emit_candidate_keys(slice_rows, totals, config),
        PACKET_SCHEMA,
    )
    texts = slices.cogroup(
        slice_counts.aggregate_count_packets(candidate_keys)
    ).applyInArrow(
        lambda slice_rows, totals: _extract_slice_texts(slice_rows, totals, config),
        keyed_pages.select("page", F.lit("").alias("text")).schema,
    )
    return texts.select("page.*", "text")


def _serialize_blocks(html: bytes) -> bytes:
    """Parse a page into text blocks and serialise them as compressed JSON for the shuffle."""
    blocks = parse_text_blocks(html.decode(errors="replace"))
    return zstandard.compress(json.dumps(blocks, ensure_ascii=False).encode(), 1)


def _deserialize_blocks(slice_rows: pa.Table) -> list[list[TextBlock]]:
    pages = map(json.loads, map(zstandard.decompress, slice_rows["blocks"].to_pylist()))
    return [list(map(TextBlock._make, page)) for page in pages]


def _build_substrings(
    pages: list[list[TextBlock]], min_tokens: int
) -> tuple[Substrings, np.ndarray]:
    """Return a substring index over the pages' token streams and the token count of each block."""
    blocks = list(chain.from_iterable(pages))
    texts = pa.array([block.text or None for block in blocks], pa.large_binary())
    words = pc.split_pattern(texts, " ")
    block_sizes = words.value_lengths().fill_null(0).to_numpy()
    encoded_words = words.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(xxh64_intdigest, encoded_words.dictionary.to_pylist()), np.uint64
    )
    paths = np.repeat(np.array([block.path for block in blocks], np.int64), block_sizes)
    tokens = (hashes >> np.uint64(1)).astype(np.int64)[
        encoded_words.indices.to_numpy()
    ] ^ paths
    block_offsets = np.cumulative_sum(block_sizes, include_initial=True)
    page_sizes = np.diff(block_offsets[np.cumsum([0, *map(len, pages)])])
    return Substrings(tokens, page_sizes, min_tokens), block_sizes


def _emit_truncated_keys(slice_rows: pa.Table, config: Extraction) -> pa.Table:
    """Emit the truncated key of every substring in a slice, or nothing for a single-slice host."""
    num_slices = slice_rows["slices"][0].as_py() or 1
    substrings, _ = _build_substrings(
        _deserialize_blocks(slice_rows) if num_slices > 1 else [], config.min_tokens
    )
    keys = slice_counts.truncate_keys(
        substrings.keys, ceil(num_slices * config.slice_bytes / _WORD_BYTES)
    )
    key_ranges = slice_counts.assign_key_ranges(substrings.keys, num_slices)
    indices = np.arange(len(keys))
    return slice_counts.build_count_packets(
        slice_rows, keys, key_ranges, indices, np.ones_like(indices)
    )


def _emit_candidate_keys(
    slice_rows: pa.Table, totals: pa.Table, config: Extraction
) -> pa.Table:
    """Emit the full key and page count of each substring whose truncated key is not unique."""
    indices, _ = slice_counts.decode_total_counts(totals)
    substrings, _ = _build_substrings(
        _deserialize_blocks(slice_rows) if indices.size else [], config.min_tokens
    )
    keys = substrings.keys[indices]
    key_ranges = slice_counts.assign_key_ranges(
        keys, slice_rows["slices"][0].as_py() or 1
    )
    return slice_counts.build_count_packets(
        slice_rows, keys, key_ranges, indices, substrings.pages[indices]
    )


def _extract_slice_texts(
    slice_rows: pa.Table, totals: pa.Table, config: Extraction
) -> pa.Table:
    pages = _deserialize_blocks(slice_rows)
    substrings, block_sizes = _build_substrings(pages, config.min_tokens)
    indices, host_counts = slice_counts.decode_total_counts(totals)
    substrings.pages[indices] = host_counts
    supports = iter(
        _compute_block_support(substrings.sharing(), block_sizes, config.covered_share)
    )
    host_pages = slice_rows["host_pages"][0].as_py() or len(pages)
    template_share = max(config.template_share, config.min_pages / host_pages)
    host_config = replace(config, template_share=template_share)

    def score_blocks(page: list[TextBlock]) -> list[_ScoredBlock]:
        return [
            _ScoredBlock(block, count, count / host_pages)
            for block, count in zip(page, supports)
        ]

    texts = [_extract_page_text(score_blocks(page), host_config) for page in pages]
    return pa.table({"page": slice_rows["page"], "text": pa.array(texts, pa.string())})


def _compute_block_support(
    token_support: np.ndarray, block_sizes: np.ndarray, covered_share: float
) -> list[int]:
    """Return, for each block, the highest page count reached by `covered_share` of its tokens."""
    radix = token_support.max(initial=0) + 1
    sorted_support = (
        np.sort(
            np.repeat(np.arange(len(block_sizes)), block_sizes) * radix + token_support
        )
        % radix
    )
    quantile_indices = np.cumsum(block_sizes) - np.ceil(
        covered_share * block_sizes
    ).astype(int)
    return np.where(
        block_sizes > 0, np.append(sorted_support, 1)[quantile_indices], 1
    ).tolist()


def _extract_page_text(page: list[_ScoredBlock], config: Extraction) -> str:
    """Return the text of the body's unique blocks and the non-template shared blocks among them."""
    content = [scored for scored in page if not scored.block.is_furniture]
    content = [scored for scored in content if scored.block.in_main] or content
    article_blocks = [scored for scored in content if scored.block.article]
    body = (
        _find_body_by_markup(article_blocks)
        if article_blocks
        else _find_body_by_weight(content)
    )
    # The body's median support estimates the number of copies of this page. Text shared by no
    # more pages than that counts as unique.
    num_copies = _weighted_median_support(body)
    unique_text_areas = {
        scored.block.area
        for scored in body
        if scored.weight and scored.pages <= num_copies
    }

    def is_boilerplate(scored: _ScoredBlock) -> bool:
        is_outside_content = not (
            scored.block.is_headline or scored.block.area in unique_text_areas
        )
        return is_outside_content or (
            scored.pages > num_copies and scored.share >= config.template_share
        )

    def is_edge_boilerplate(scored: _ScoredBlock) -> bool:
        is_common = scored.pages > num_copies and scored.share >= config.margin_share
        return not scored.block.is_headline and (scored.block.is_link or is_common)

    main_blocks = [
        scored for scored in body if scored.block.text and not is_boilerplate(scored)
    ]
    if not article_blocks:
        for _ in ("front", "back"):
            main_blocks = list(dropwhile(is_edge_boilerplate, main_blocks))[::-1]
    return " ".join(scored.block.text for scored in main_blocks)


def _find_body_by_markup(blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Return the article containing the headline, or else the one with the highest text weight."""
    weights = _compute_text_weights(blocks, "article")
    headline_idx = _find_headline_index(blocks)
    best_article = (
        max(weights, key=weights.get)
        if headline_idx is None
        else blocks[headline_idx].block.article
    )
    return [scored for scored in blocks if scored.block.article == best_article]


def _find_body_by_weight(blocks: list[_ScoredBlock]) -> list[_ScoredBlock]:
    """Return the highest-weight area or, with a headline, all blocks from it through the body area.

    After a headline, the body area is the first to reach `_MIN_AREA_WEIGHT_RATIO` of the highest
    weight, since reader comments may be longer than the article.
    """
    if not blocks:
        return []
    headline_idx = _find_headline_index(blocks)
    weights = _compute_text_weights(blocks[headline_idx:], "area")
    min_weight = max(weights.values()) * (
        1 if headline_idx is None else _MIN_AREA_WEIGHT_RATIO
    )
    best_area = next(area for area, weight in weights.items() if weight >= min_weight)
    indices = [i for i, scored in enumerate(blocks) if scored.block.area == best_area]
    return blocks[
        indices[0] if headline_idx is None else headline_idx : indices[-1] + 1
    ]


def _find_headline_index(blocks: list[_ScoredBlock]) -> int | None:
    """Return the index of the least shared headline, unless most pages have it (e.g. a site name)."""
    headline_indices = [
        i for i, scored in enumerate(blocks) if scored.block.is_headline
    ]
    best_idx = min(headline_indices, key=lambda i: blocks[i].pages, default=None)
    return (
        None
        if best_idx is None
        or (blocks[best_idx].pages > 1 and blocks[best_idx].share > 0.5)
        else best_idx
    )


def _compute_text_weights(blocks: list[_ScoredBlock], group_by: str) -> Counter:
    """Sum the weights of non-headline blocks per article or area, in page order."""
    weights = Counter()
    for scored in blocks:
        weights[getattr(scored.block, group_by)] += (
            0 if scored.block.is_headline else scored.weight
        )
    return weights


def _weighted_median_support(body: list[_ScoredBlock]) -> int:
    """Return the median support of the body's blocks, weighted by their text weight."""
    by_support = sorted((scored.pages, scored.weight) for scored in body) or [(1, 0)]
    cumulative_weights = np.cumsum([weight for _, weight in by_support])
    return by_support[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)][
        0
    ]
