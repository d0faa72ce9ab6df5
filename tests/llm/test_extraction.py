"""Test the suffix array against brute-force counts and extraction on sites with known articles."""

import numpy as np
import pytest

from chainloom.llm.extraction import Extraction, extract_main_text
from chainloom.llm.html_blocks import parse_text_blocks
from chainloom.llm.suffix_array import Substrings, build_suffix_array
from tests.llm.corpus import sort_rows, pages, generate_text
from tests.support.results import get_final_plan, values

MENU_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text("menu", 8).split()
)
SMALL_PRINT = generate_text("small print", 150)
APPEAL = generate_text("appeal", 15)
QUOTE = generate_text("quote", 40)


def marked_page(number, paragraphs):
    """Build a page with semantic markup that also has boilerplate inside the article."""
    headline, *rest = paragraphs
    return f"""<!DOCTYPE html><head><title>Site</title><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav>
        <div class="layout with-sidebar"><main><div class="ad">{generate_text(-number, 30)}</div>
        <article><header><h1>{headline}</h1></header><p>{"<p><b>".join(rest)}<p>{APPEAL} {number}
        <div class="shareBar">Share {number}</div><div>{generate_text(number % 8 - 99, 12)}</div></article>
        <section id="comments"><article><p>{generate_text(f"comment {number}", 400)}</article></section>
        </main><aside>{generate_text(f"aside {number}")}</aside></div><footer>{SMALL_PRINT}</footer>"""


def unmarked_page(number, paragraphs):
    """Build a page where only repetition distinguishes the longer boilerplate from the article."""
    headline, first, *rest = paragraphs
    return f"""<div class="c1"><ul>{MENU_HTML}</ul></div><div class="c2"><p>{SMALL_PRINT}</div>
        <h1>{headline}</h1><div class="c3"><p>{first}<p>{APPEAL}<p>{"<p>".join(rest)}
        <p>{generate_text(f"campaign {number % 2}", 20)}</div>
        <div class="c4"><div><p>{generate_text(f"comment {number}", 20)}</div></div>"""


def table_page(number, paragraphs):
    """Build a table-layout page with no CSS classes and more comment text than article text."""
    headline, *rest = paragraphs
    comments = "".join(
        f"<p>{generate_text(f'comment {number} {reader}', 60)}" for reader in range(4)
    )
    return f"""<div><h1>The Site</h1><p>{APPEAL}</div><table><tr><td><ul>{MENU_HTML}</ul>
        <td><h1>{headline}</h1><div><a href="/">{generate_text(f"tag {number}", 3)}</a></div>
        <p>{"<p>".join(rest)}<td><p>{SMALL_PRINT}<tr><td>{comments}</table>"""


def divided_page(number, paragraphs):
    """Build a page with no heading element and each paragraph in its own div."""
    blocks = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>{SMALL_PRINT}</div><div>{blocks}</div><div><p>{generate_text(number % 5 - 9, 20)}</div>"


def article(number):
    quotes = [QUOTE] if number % 3 == 0 else []
    return [
        f"Story {number}",
        generate_text(number, 50),
        *quotes,
        "Notes",
        generate_text(number + 0.5, 30),
    ]


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 200])
def test_suffixes_are_sorted_by_prefix(depth):
    tokens = np.random.default_rng(depth).integers(3, size=150)
    starts, intervals = build_suffix_array(tokens, depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in starts]
    assert prefixes == sorted(
        tuple(tokens[start : start + depth]) for start in range(150)
    )
    assert len(set(zip(prefixes, intervals))) == len(set(prefixes)) == intervals[-1]


def test_sharing_matches_brute_force_substring_counts():
    rng = np.random.default_rng(0)
    streams = [
        "".join(map(str, rng.integers(3, size=size))) for size in (30, 0, 3, 40, 25, 4)
    ]
    expected = [
        max(
            [1]
            + [
                sum(stream[start : start + 4] in other for other in streams)
                for start in range(max(pos - 3, 0), min(pos, len(stream) - 4) + 1)
            ]
        )
        for stream in streams
        for pos in range(len(stream))
    ]
    tokens = np.array(list(map(int, "".join(streams))))
    sizes = np.array(list(map(len, streams)))
    assert Substrings(tokens, sizes, 4).sharing().tolist() == expected


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a&amp;b &#233;&lt;\n\t<b>c</b>d<br>e<p>f</p>g",
            ["a&b é< cd", "e", "f", "g"],
        ),
        (
            "<p>a<script>'<p>'</script>b<!-- <p> -->c<span hidden><p>x</p></span>d",
            ["abcd"],
        ),
        (
            "</div></p><table><tr><td>a<td>b<tr><td>c</table><![if x]>1 < 2",
            [*"abc", "1 < 2"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["references", "invisible", "broken", "nested"],
)
def test_parse_text_blocks(html, blocks):
    assert [block.text for block in parse_text_blocks(html)] == blocks


@pytest.mark.parametrize("slice_bytes", [4 << 20, 40_000, 1000])
def test_extracts_full_articles_without_boilerplate(spark, slice_bytes):
    # The last pages of each host duplicate earlier articles.
    article_numbers = [*range(30), 3, 3, 4]
    rows = [
        (
            page_id,
            f"https://{layout.__name__}.example/{page_id}",
            layout(page_id, article(number)),
        )
        for layout in (marked_page, unmarked_page, table_page, divided_page)
        for page_id, number in enumerate(article_numbers)
    ]
    extracted_df = extract_main_text(
        pages(spark, rows), Extraction(slice_bytes=slice_bytes)
    )
    expected = [
        (page_id, url, " ".join(article(article_numbers[page_id])))
        for page_id, url, _ in rows
    ]
    assert values(extracted_df) == sorted(expected)
    assert "ReusedExchange" in get_final_plan(extracted_df)


def test_detects_boilerplate_with_variable_word_at_one_page_per_slice(spark):
    template = "<article><p>{}<p>" + APPEAL + " {}<p>{}</article>"
    parts_by_page = {
        page_id: (generate_text(page_id, 40), page_id, generate_text(page_id + 0.5, 40))
        for page_id in range(6)
    }
    rows = [
        (page_id, "https://a.example", template.format(*parts))
        for page_id, parts in parts_by_page.items()
    ]
    extracted_df = extract_main_text(pages(spark, rows), Extraction(slice_bytes=10))
    expected = [
        (page_id, f"{first} {last}")
        for page_id, (first, _, last) in parts_by_page.items()
    ]
    assert values(extracted_df, "page_id", "text") == expected


@pytest.mark.parametrize("slice_bytes", [4 << 20, 200])
def test_returns_text_for_every_edge_case_page(spark, slice_bytes):
    long_text = generate_text("long", 60_000)
    duplicate_html = f"<nav>{MENU_HTML}</nav><p>{QUOTE}"
    cases = [
        ((1, None, None), ""),
        ((2, "https://blank.example", ""), ""),
        ((3, "no url", "plain <i>text</i>"), "plain text"),
        ((4, "//a.example", "<p>Elsewhere</p><article></article>"), ""),
        ((None, "https://long.example", f"<article>{long_text}"), long_text),
        (
            (6, "https://tie.example", "<article>one</article><article>two</article>"),
            "one",
        ),
        *[((7, "https://copies.example", duplicate_html), QUOTE)] * 8,
    ]
    pages_df = pages(spark, [row for row, _ in cases])
    extracted_df = extract_main_text(pages_df, Extraction(slice_bytes=slice_bytes))
    assert values(extracted_df) == sort_rows((*row[:2], text) for row, text in cases)
    assert extract_main_text(pages(spark, [])).isEmpty()
