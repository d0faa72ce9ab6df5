"""Quality filters for text that compresses too well (repetition) or too poorly (noise).

The compression ratio of prose decreases with length, so each length range has its own band of
accepted Zstandard ratios. Fixed-size chunks are also measured, because a repetitive section and a
noisy one can cancel out over a whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, compress

from chainloom.llm.batches import make_batch_udf, make_row_udf
from chainloom.llm.suffix_array import build_suffix_array
from chainloom.llm.texts import utf8

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Every other byte starts a code point within a word.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_SIGNALS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, ratio double, n_chunks long, n_odd_chunks long
"""


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-raw size ratios for texts of at least `min_bytes`."""

    min_bytes: int
    low: float
    high: float


# Wide enough for prose at level 3. Very short texts have no upper limit due to frame overhead.
PROSE_BANDS = (
    CompressionBand(0, 0.38, math.inf),
    CompressionBand(256, 0.36, 0.90),
    CompressionBand(512, 0.33, 0.80),
    CompressionBand(1024, 0.30, 0.73),
    CompressionBand(4096, 0.23, 0.66),
    CompressionBand(16384, 0.19, 0.62),
    CompressionBand(65536, 0.15, 0.60),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for a text. `bands` must be sorted by `min_bytes` and start at 0."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: Sequence[CompressionBand] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    chunk_ratios: tuple[float, float] = (0.30, 0.73)
    max_odd_chunk_share: float = 0.3

    def band(self, num_bytes: int) -> CompressionBand:
        """Return the compression band for a text of `num_bytes` bytes."""
        return next(
            band for band in reversed(self.bands) if band.min_bytes <= num_bytes
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id` with its word counts, compression metrics and filter decision.

    `base_failed` flags texts with too few words or too many words in repeated n-grams. `reason`
    is the first failed rule, or null if the text is `kept`. Null and empty texts have zero counts
    and a null ratio, and are rejected. Each row is evaluated in full and independently, without a
    shuffle, so null ids, duplicate rows and other columns have no effect. Empty input returns no
    rows.
    """
    return docs.select("doc_id", _compute_signals(rules).alias("signals")).select(
        "doc_id", "signals.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    return docs.filter(_compute_signals(rules)["kept"])


def fit_compression_bands(
    docs: DataFrame, tolerance: float, rules: QualityRules = QualityRules()
) -> QualityRules:
    """Return `rules` with bands centered on the corpus's median compression ratios.

    A `tolerance` of 0.1 allows a 10% deviation. Lengths are bucketed by half powers of two, and
    medians are computed over all distinct texts. Fitted bands catch subtler defects, but only suit
    a corpus in a single writing system. If the corpus has no text, `rules` is returned unchanged.
    """
    raw_size = F.length(utf8())
    compressed_size = make_row_udf(
        lambda text: len(compress(text, rules.level)), "long"
    )(utf8())
    medians = (
        docs.filter(raw_size > 0)
        .select(
            F.floor(2 * F.log2(raw_size)),
            F.round(compressed_size / raw_size, 3),
            F.xxhash64("text"),
        )
        .toDF("half_octave", "ratio", "text_hash")
        .distinct()
        .groupBy("half_octave")
        .agg(F.median("ratio"))
    )
    bands = [
        CompressionBand(
            math.ceil(2 ** (size_bucket / 2)),
            ratio * (1 - tolerance),
            ratio * (1 + tolerance),
        )
        for size_bucket, ratio in sorted(medians.collect())
    ]
    return (
        replace(rules, bands=(bands[0]._replace(min_bytes=0), *bands[1:]))
        if bands
        else rules
    )


def _compute_signals(rules: QualityRules) -> Column:
    def measure_batch(texts: Iterator[bytes]) -> Iterator[dict]:
        return map(partial(_measure_text, rules, ZstdCompressor(rules.level)), texts)

    return make_batch_udf(measure_batch, _SIGNALS_SCHEMA)(utf8())


def _measure_text(rules: QualityRules, compressor: ZstdCompressor, text: bytes) -> dict:
    def compression_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else math.nan

    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    num_repeated_words = _count_repeated_words(words, rules.repeat_window)
    ratio = compression_ratio(text)
    band = rules.band(len(text))
    low, high = rules.chunk_ratios
    is_outlier = [
        not low <= compression_ratio(chunk) <= high
        for chunk in _iter_chunks(text, rules.chunk_bytes)
    ]
    violations = {
        "too_few_words": len(words) < rules.min_words,
        "repeated_words": 100 * num_repeated_words
        > rules.max_repeat_percent * len(words),
        "repetitive": ratio < band.low,
        "incompressible": ratio > band.high,
        "odd_chunks": sum(is_outlier) > rules.max_odd_chunk_share * len(is_outlier),
    }
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _NON_WORD_BYTES)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated_words,
        "base_failed": violations["too_few_words"] or violations["repeated_words"],
        "kept": not any(violations.values()),
        "reason": next(filter(violations.get, violations), None),
        "ratio": ratio if text else None,
        "n_chunks": len(is_outlier),
        "n_odd_chunks": sum(is_outlier),
    }


def _iter_chunks(text: bytes, chunk_size: int) -> Iterator[bytes]:
    """Yield full-size chunks covering the text (the last may overlap); none if it is too short."""
    if len(text) >= chunk_size:
        yield from (
            text[start : start + chunk_size]
            for start in range(0, len(text) - chunk_size, chunk_size)
        )
        yield text[-chunk_size:]


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    """Count the words covered by n-grams that occur more than once."""
    if len(words) <= ngram_size:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int64)
    starts, ngram_ids = build_suffix_array(word_ids, ngram_size)
    is_repeated = np.empty(len(words), bool)
    is_repeated[starts] = np.bincount(ngram_ids)[ngram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(ngram_size, bool))))
