import random
from collections import Counter

from pyspark.sql import functions as F

from reelrank.llm.boilerplate import host_of, remove_boilerplate, visible_text
from tests.llm.support import collect_by_id, create_test_df

PAGES_SCHEMA = "page_id BIGINT, url STRING, text STRING"


def evaluate(spark, column_fn, cases):
    return list(
        spark.range(1)
        .select(*(column_fn(F.lit(case).cast("string")) for case in cases))
        .first()
    )


def test_extracts_host_from_url(spark):
    cases = {
        "https://Docs.Example.test:8080/a?b#c": "docs.example.test",
        "//name@example.test.": "example.test",
        "http://[::1]/": "[::1]",
        "not a url": None,
        "file:///page": None,
        None: None,
    }
    assert evaluate(spark, host_of, cases) == list(cases.values())


def test_extracts_visible_text_from_html(spark):
    cases = {
        "<P>a <b>b</b><br>c &amp;lt; 1 < 2</p>": "\na b\nc &lt; 1 < 2\n",
        'a<script>s = "</p>"</SCRIPT><!-- <p>x -->b<style>never closed': "a\n\nb\n",
        None: None,
    }
    assert evaluate(spark, visible_text, cases) == list(cases.values())


def test_removes_lines_by_page_frequency_per_host(spark):
    texts = ["menu\nhalf\nown\nown\nown", "menu\nhalf", " menu\r\n\nlast", None]
    rows = [(i, "http://a.test/", text) for i, text in enumerate(texts)]
    rows += [
        (4, "http://b.test/", "menu"),
        (5, None, "menu"),
        (6, None, "menu"),
        (7, "http://b.test/", ""),
    ]
    rows += [rows[1], (None, "http://a.test/", "half")]
    result = collect_by_id(
        remove_boilerplate(
            create_test_df(spark, rows, PAGES_SCHEMA), max_ratio=0.5, min_pages=2
        )
    )
    assert {page_id: tuple(row[2:]) for page_id, row in result.items()} == {
        0: ("half\nown\nown\nown", 5, 1),
        1: ("half", 2, 1),
        2: ("last", 2, 1),
        3: ("", 0, 0),
        4: ("menu", 1, 0),
        5: ("menu", 1, 0),
        6: ("menu", 1, 0),
        7: ("", 0, 0),
    }


def test_matches_brute_force_with_host_skew_and_very_long_page(spark, as_if_huge):
    rng = random.Random(2)
    hosts = [rng.choice(["hot.test", f"h{rng.randrange(25)}.test"]) for _ in range(400)]
    pages = [
        [f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(12))]
        for _ in hosts
    ]
    pages[0] = [f"line {line_number}" for line_number in range(60_000)]
    host_counts = Counter(hosts)
    line_counts = Counter(
        (host, line) for host, page in zip(hosts, pages) for line in set(page)
    )
    rows = [
        (i, f"http://{host}/{i}", "\n".join(page))
        for i, (host, page) in enumerate(zip(hosts, pages))
    ]
    result = collect_by_id(
        remove_boilerplate(create_test_df(spark, rows, PAGES_SCHEMA))
    )
    for i, (host, page) in enumerate(zip(hosts, pages)):
        expected_lines = [
            line
            for line in page
            if line_counts[host, line] < 3
            or 10 * line_counts[host, line] <= host_counts[host]
        ]
        assert tuple(result[i]) == (
            i,
            host,
            "\n".join(expected_lines),
            len(page),
            len(page) - len(expected_lines),
        )


def test_empty_table(spark):
    assert remove_boilerplate(create_test_df(spark, [], PAGES_SCHEMA)).collect() == []
