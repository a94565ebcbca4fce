import html
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyquilt.llm import main_text, queries
from skyquilt.llm.html_lines import FURNITURE, extract_text_lines
from skyquilt.llm.main_text import longest_common_subsequence, extract_main_text
from tests.helpers import read_table_rows
from tests.llm.corpora import LONG_TEXT, make_dataframe


def test_extracts_exact_article_text_from_supplied_pages(spark, supplied):
    expected = []
    for page in read_table_rows(supplied, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(
        row[:4] for row in queries.html_extraction(spark, supplied).collect()
    ) == sorted(expected)


def make_non_semantic_page(section: str, *lines: str) -> str:
    return "".join(
        f"<div class=x>{line}</div>"
        for line in ["Site", f"All {section}", *lines, "Imprint"]
    )


@pytest.mark.parametrize("block_pages", [4, 256])
def test_diff_removes_template_shared_with_neighbouring_urls(
    spark, monkeypatch, without_broadcasts, block_pages
):
    monkeypatch.setattr(main_text, "_BLOCK_PAGES", block_pages)
    articles = {
        (section, n): [f"{section} {n}", "Site"][: 1 + (n == 3)]
        for section in "abc"
        for n in range(7)
    }
    # Add a duplicate page and a non-template line shared by two neighbouring pages.
    articles |= {
        ("a", 1): articles["a", 0],
        ("b", 0): ["b 0", "Thanks."],
        ("b", 1): ["b 1", "Thanks."],
    }
    pages = {
        f"https://Host.test/{key[0]}/{key[1]}": make_non_semantic_page(key[0], *lines)
        for key, lines in articles.items()
    }
    isolated_pages = dict.fromkeys(
        ["http://other.test/a/1", None, "no host"], make_non_semantic_page("a", "text")
    )
    rows = [
        (page_id, *page)
        for page_id, page in enumerate((pages | isolated_pages).items())
    ]
    expected_texts = ["\n".join(lines) for lines in articles.values()] + [
        "Site\nAll a\ntext\nImprint"
    ] * 3
    actual = (
        extract_main_text(make_dataframe(spark, [*rows, rows[12]], "pages"))
        .select("page_id", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        [*enumerate(expected_texts), (12, expected_texts[12])]
    )


def test_removes_template_from_long_runs_of_refetched_and_duplicate_pages(
    spark, monkeypatch
):
    monkeypatch.setattr(main_text, "_BLOCK_PAGES", 8)
    pages = [("//refetched/m", f"version {n}") for n in range(40)] + [
        (f"//copied/m{n}", "copy") for n in range(40)
    ]
    pages += [
        (f"//{host}/{path}", f"about {path}")
        for host in ("refetched", "copied")
        for path in "az"
    ]
    rows = [
        (page_id, url, make_non_semantic_page("news", line))
        for page_id, (url, line) in enumerate(pages)
    ]
    actual = sorted(extract_main_text(make_dataframe(spark, rows, "pages")).collect())
    assert [row.text for row in actual] == [line for _, line in pages]


def test_neighbour_search_skips_superset_pages_and_stops_at_host_boundary(spark):
    pages = {"m": ["story"], **{f"m{n}": ["story", f"reply {n}"] for n in range(40)}}
    pages = {
        f"//{host}/{path}": lines
        for host in ("one", "two")
        for path, lines in pages.items()
    } | {"//one/z": ["z"]}
    rows = [
        (page_id, url, make_non_semantic_page("news", *lines))
        for page_id, (url, lines) in enumerate(pages.items())
    ]
    text_by_url = {
        row.url: row.text
        for row in extract_main_text(make_dataframe(spark, rows, "pages")).collect()
    }
    assert (
        text_by_url["//one/m"] == "story"
        and text_by_url["//two/m"] == "Site\nAll news\nstory\nImprint"
    )


def test_keeps_shared_prose_and_drops_dynamic_boilerplate_only_with_trust_markup(spark):
    page_template = "<nav>Menu {0}</nav><article><p>Own {0}</p><p>Common</p><div>Print</div></article>"
    pages = make_dataframe(
        spark,
        [
            (page_id, f"//host/{page_id}", page_template.format(page_id))
            for page_id in range(3)
        ],
        "pages",
    )
    assert min(extract_main_text(pages).collect())[2:] == ("Own 0\nCommon", 12, 2)
    assert (
        min(extract_main_text(pages, trust_markup=False).collect()).text
        == "Menu 0\nOwn 0"
    )


def test_extraction_handles_edge_case_pages(spark):
    lines = [f"line {i}" for i in range(20_000)]
    expected_by_html = {
        None: "",
        "": "",
        "<p>": "",
        f"<p>{LONG_TEXT}": LONG_TEXT,
        "<b><div>".join(lines): "\n".join(lines),
    }
    rows = [(None, f"//host/{i}", page) for i, page in enumerate(expected_by_html)]
    actual = extract_main_text(make_dataframe(spark, rows, "pages")).collect()
    assert Counter(row.text for row in actual) == Counter(expected_by_html.values())


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<title>t</title><p> a\n\t<b>b</b>c &amp;lt; &#x1F600;&nbsp;<br>d<p>e",
            ["a bc &lt; 😀 d", "e"],
        ),
        (
            '<script>x = "</p>"</script><style>p{}</style><!-- <p>c -->a<p hidden>b</p><![odd]>',
            ["a"],
        ),
        ("<header>h</header><aside>s</aside><form><p>f</form><p>a<footer>f", ["a"]),
        (
            '<div id="cookieNotice">c</div><div class="has-sidebar">a <span class="ad">x</span></div>',
            ["a"],
        ),
        (
            "x<article><header><h1>T</h1>by me</header><p>a<div class=comments><article>c</article></div>",
            ["T", "a"],
        ),
        (
            "<ul><li class=ad>x<li>a<ul><li>b</ul></ul><table><tr><td>c<td>d<tr><td>e",
            list("abcde"),
        ),
        ("<form><main><h2 id=comments>T</h2></main></form>", ["T"]),
        (
            '<div class="sidebar-left"><article><p>a<p class=ad>x</article><p>y</div>',
            ["a"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/n>News</a></div><p>See <a href=/>this</a>.",
            ["See this."],
        ),
        ("<b><article><p>a</b>b<i hidden>x</i><p>c", ["ab", "c"]),
        ("<p>R&D <a href='cut", ["R&D"]),
        ("<p>1 < 2 at R&D", ["1 < 2 at R&D"]),
    ],
)
def test_extracts_non_boilerplate_lines(page, lines):
    assert [
        line for line, label in extract_text_lines(page) if label != FURNITURE
    ] == lines


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!-[]&#;='\" x1",
                "<p",
                "</p>",
                "<li>",
                "<script>",
                "<![",
                "&#x",
                "9" * 5000,
            ]
        )
    )
)
def test_any_text_can_be_parsed(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line, _ in extract_text_lines("".join(fragments))
    )


@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
