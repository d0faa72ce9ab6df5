"""Benchmark decontamination: find benchmark questions and answers in a corpus with Aho-Corasick.

Corpus and benchmark are normalised the same way: A to Z are lower-cased, and all non-alphanumeric
ASCII characters are word separators. Every word n-gram of a benchmark item becomes a pattern in
the automaton, which scans each document in a single pass. The corpus is never shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyarrow.parquet import ParquetFile
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.llm.batches import make_batch_udf, find_true_runs
from chainloom.llm.task_files import open_file
from chainloom.llm.texts import iter_shingles, utf8
from chainloom.workspace import stage

Item = tuple[str | None, bytes]

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_OVERLAP_SCHEMA = "n_words long, n_hit long, items array<string>, spans array<struct<start int, end int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Each of an item's `text_columns`, such as a question and an answer, is split into n-grams of
    `window_words` words. A shorter text is a single n-gram, and a text without words yields none.
    Each automaton holds about `automaton_bytes` of patterns and uses about 50 times that in memory.
    Larger benchmarks are split across automata that scan each batch in turn, with the same result.
    """

    window_words: int = 10
    text_columns: Sequence[str] = ("text",)
    automaton_bytes: int = 4 << 20


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and `n_hit`, the number of words in matched n-grams.

    `items` holds the sorted, distinct ids of the matched items as strings. `spans` holds the ranges
    of matched words in the original text, as zero-based, end-exclusive code point offsets. Null
    texts have no words. An item with a null id counts towards `n_hit` but is not listed in `items`.
    Rows are scanned in full and independently, so null ids, duplicate rows and extra columns do not
    affect the matches. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    overlap = _compute_overlap(benchmark, config).alias("overlap")
    return docs.select("doc_id", overlap).select("doc_id", "overlap.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns regardless of their names."""
    return docs.filter(_compute_overlap(benchmark, config)["n_hit"] == 0)


def _compute_overlap(benchmark: DataFrame, config: MatchConfig) -> Column:
    """Build the overlap struct column for a benchmark.

    Small benchmarks are shipped in the task closure; larger ones are read from shared storage.
    """
    texts = F.explode(F.array(*map(utf8, config.text_columns))).alias("text")
    items = stage(benchmark.select(F.col("item_id").cast("string"), texts))
    if items.is_small:
        read_items = partial(iter, list(map(tuple, items.rows.collect())))
    else:
        read_items = partial(_read_benchmark_items, items.rows.inputFiles())
    return make_batch_udf(
        partial(_scan_texts, _BenchmarkAutomata(read_items, config)), _OVERLAP_SCHEMA
    )(utf8())


def _read_benchmark_items(files: Sequence[str]) -> Iterator[Item]:
    for uri in files:
        with open_file(uri) as file:
            for batch in ParquetFile(file).iter_batches(1024):
                yield from zip(*batch.to_pydict().values())


@dataclass
class _BenchmarkAutomata:
    """Lazily built automata that map each pattern to its word count and the items containing it.

    If the whole benchmark fits in one automaton, it is cached and reused for all batches of a task.
    """

    read_items: Callable[[], Iterable[Item]]
    matching: MatchConfig
    whole: ahocorasick.Automaton | None = None

    def __iter__(self) -> Iterator[ahocorasick.Automaton]:
        return self._build() if self.whole is None else iter([self.whole])

    def _build(self) -> Iterator[ahocorasick.Automaton]:
        automaton = ahocorasick.Automaton()
        pattern_bytes = 0
        is_cacheable = True
        for item_id, text in self.read_items():
            words = _tokenize(text)
            for ngram in iter_shingles(
                words, min(self.matching.window_words, len(words))
            ):
                if pattern_bytes >= self.matching.automaton_bytes:
                    automaton.make_automaton()
                    yield automaton
                    automaton.clear()
                    pattern_bytes, is_cacheable = 0, False
                pattern = _join_with_boundaries(ngram)
                if pattern not in automaton:
                    automaton.add_word(pattern, (len(ngram), set()))
                automaton.get(pattern)[1].add(item_id)
                pattern_bytes += len(pattern)
        if pattern_bytes:
            automaton.make_automaton()
            self.whole = automaton if is_cacheable else None
            yield automaton


def _scan_texts(
    automata: _BenchmarkAutomata, texts: Iterator[bytes]
) -> Iterator[tuple]:
    originals = list(texts)
    normalized = [_join_with_boundaries(_tokenize(text)) for text in originals]
    hits = defaultdict(partial(array, "i"))
    matched_items = defaultdict(set)
    for automaton in automata:
        for row, text in enumerate(normalized):
            for end, (length, item_ids) in automaton.iter(text):
                hits[row].extend((end, length))
                matched_items[row] |= item_ids
    for row, (original, text) in enumerate(zip(originals, normalized, strict=True)):
        n_hit, spans = (
            _compute_hit_spans(original, text, hits[row]) if row in hits else (0, [])
        )
        yield text.count(" ") - 1, n_hit, sorted(matched_items[row] - {None}), spans


def _compute_hit_spans(
    original: bytes, normalized: str, hits: array
) -> tuple[int, list[tuple[int, int]]]:
    """Count the matched words and map their spans back to offsets in the original text.

    `hits` is a flat array of (end offset in the normalised text, word count) pairs, one per match.
    """
    space_offsets = np.flatnonzero(
        np.frombuffer(normalized.encode("latin-1"), np.uint8) == ord(" ")
    )
    end_offsets, lengths = np.reshape(hits, (-1, 2)).T
    end_words = np.searchsorted(space_offsets, end_offsets)
    opened, closed = (
        np.bincount(idx, minlength=len(space_offsets))
        for idx in (end_words - lengths, end_words)
    )
    is_hit = np.cumsum(opened - closed) > 0
    word_spans = [
        word.span()
        for word in _WORD_PATTERN.finditer(original.decode(errors="replace"))
    ]
    spans = [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in find_true_runs(is_hit)
    ]
    return int(is_hit.sum()), spans


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_with_boundaries(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so only whole words match; decode one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
