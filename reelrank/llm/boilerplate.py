"""Removing the lines that a site repeats on its pages: menus, footers and notices.

A line is judged within its own site, so a sentence that many sites quote once stays. Everything here is
built from SQL functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.tables import deduplicate_by_id
from reelrank.operators.joins import attach
from reelrank.sources.workspace import materialize_large

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
)

# HTML elements that begin a new line, and the entities that stand for markup characters.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br dd div dl dt figcaption footer form h[1-6] header hr li main nav "
    "ol p pre section table td th title tr ul"
).split()
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

COMMENT = r"!--.*?(?:-->|\z)"
CODE = r"(script|style)\b.*?(?:</\1\s*>|\z)"
LINE_BREAK_PATTERN = (
    rf"(?is)<(?:{COMMENT}|{CODE}|/?(?:{'|'.join(BLOCK_ELEMENTS)})\b[^<>]*>)"
)
OTHER_TAG_PATTERN = r"<[A-Za-z/!?][^<>]*>"


def host_of(url: Column) -> Column:
    """A URL's host in lower case, or null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))


def visible_text(html: Column) -> Column:
    """The text of a page with a line for each block, without tags, scripts, styles and comments."""
    bare = F.regexp_replace(
        F.regexp_replace(html, LINE_BREAK_PATTERN, "\n"), OTHER_TAG_PATTERN, ""
    )
    return reduce(
        lambda text, name: F.replace(text, F.lit(name), F.lit(HTML_ENTITIES[name])),
        HTML_ENTITIES,
        bare,
    )


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """(page_id, host, text, n_lines, n_dropped) for `pages` (page_id, url, text).

    A line is dropped from all pages of a host if more than `max_ratio` of them contain it, and at least
    `min_pages` do, which keeps a small site from being emptied. Lines are trimmed and blank ones left out.
    A line counts once per page; lines are told apart by a 64-bit hash.

    A page with a null or empty text has no lines but counts towards its host's total. A page without a
    host keeps all lines. Rows without an id are left out, rows that share an id count once (with their
    greatest text), and other columns are ignored.
    """
    unique = deduplicate_by_id(
        pages.select("page_id", "url", "text"), "page_id", "text"
    )
    trimmed = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\r")),
    )
    lines = F.array_remove(trimmed, "").alias("lines")
    lined = materialize_large(
        unique.select("page_id", host_of(F.col("url")).alias("host"), lines)
    )

    hashes = F.transform("lines", lambda line: F.xxhash64(line))
    hashed = lined.filter(F.col("host").isNotNull()).select(
        "page_id", "host", hashes.alias("hashes")
    )
    repeated = materialize_large(_find_boilerplate_lines(hashed, max_ratio, min_pages))
    numbered = hashed.select(
        "page_id", "host", F.posexplode_outer("hashes").alias("number", "line")
    )
    matched = attach(numbered, repeated, ["host", "line"], "left_semi")
    dropped = matched.groupBy("page_id").agg(F.collect_list("number").alias("dropped"))

    numbers = F.coalesce("dropped", F.array())
    kept = F.array_except(F.transform("lines", lambda _, number: number), numbers)
    return lined.join(dropped, "page_id", "left").select(
        "page_id",
        "host",
        F.array_join(
            F.transform(kept, lambda number: F.col("lines")[number]), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(numbers).cast("long").alias("n_dropped"),
    )


def _find_boilerplate_lines(
    hashed: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """(host, line) of the boilerplate. Counts are keyed by both, so a large host is spread over all tasks."""
    totals = materialize_large(
        hashed.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    counts = (
        hashed.select("host", F.explode(F.array_distinct("hashes")).alias("line"))
        .groupBy("host", "line")
        .count()
    )
    shares = attach(counts.filter(F.col("count") >= min_pages), totals, "host")
    return shares.filter(F.col("count") / F.col("host_pages") > max_ratio).select(
        "host", "line"
    )
