"""Small test corpora. All words, pages and addresses are synthetic."""

import random
from itertools import product

import pyarrow as pa

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pé ri so tu vä xe zy and the ing or".split()
)
_VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WORD_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]

# Column names that operators use internally and that may collide with input columns.
CONFLICTING_COLUMNS = (
    "fingerprint identity row key bucket position size score kept signals overlap first group"
    " stays turn page host slice capture content passages cut _hash _shard _position"
).split()


def generate_text(seed, words=120):
    """Generate seeded random text with Zipf-like word frequencies."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, _WORD_WEIGHTS, k=words))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_documents():
    """Return (id, text) rows with nulls, blanks, very long text, Unicode and a duplicate row."""
    duplicate_row = (9, generate_text("repeated"))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "Two WORDS only\n\nÉÉ <|endoftext|> it's 🙂🙂 \x00 "),
        (6, generate_text("long", 30_000)),
        (7, "x" * 50_000),
        (None, generate_text("unnamed")),
        (None, None),
        duplicate_row,
        duplicate_row,
        (-(2**63), generate_text("lowest")),
        (2**63 - 1, generate_text("highest")),
    ]


def frame(spark, rows, **columns):
    """Create a DataFrame from tuples and Arrow column types, appending `CONFLICTING_COLUMNS`."""
    table = pa.table(
        [[row[i] for row in rows] for i in range(len(columns))],
        schema=pa.schema(columns),
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(f"own {name}", len(rows)))
    return spark.createDataFrame(table)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` rows."""
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_documents_df(spark, rows):
    """Create a DataFrame from `(doc_id, text, source)` rows."""
    return frame(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def pages(spark, rows):
    """Create a DataFrame from `(page_id, url, html)` rows."""
    return frame(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def sort_rows(rows):
    """Sort tuples with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_columns_preserved(result, input_df):
    """Assert that the result keeps the input schema and the values of `CONFLICTING_COLUMNS`."""
    assert result.dtypes == input_df.dtypes
    expected = tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert set(map(tuple, result.select(*CONFLICTING_COLUMNS).collect())) == {expected}
