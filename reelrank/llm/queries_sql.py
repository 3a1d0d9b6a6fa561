"""Reference implementations of the corpus queries in DuckDB SQL, for small tables with unique ids."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from reelrank.llm.boilerplate import (
    BLOCK_ELEMENTS,
    HTML_ENTITIES,
    HOST_PATTERN,
    OTHER_TAG_PATTERN,
)


def _tokenize_sql(table: str, key: str, word_pattern: str) -> str:
    """Build SQL that returns one row per word, with its 1-based position `place` and the text's `n_words`."""
    lowercase_expr = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"""
    SELECT {key}, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT {key}, regexp_extract_all({lowercase_expr}, '{word_pattern}') AS words FROM {table})"""


def _unescape_html_sql(html_expr: str) -> str:
    return reduce(
        lambda expr, entity: f"replace({expr}, '{entity}', $${HTML_ENTITIES[entity]}$$)",
        HTML_ENTITIES,
        html_expr,
    )


SPACED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE words AS ({_tokenize_sql("documents", "doc_id", SPACED_WORD)}),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n_words),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

CONTAMINATION_REPORT = f"""
WITH words AS ({_tokenize_sql("documents", "doc_id", ALPHANUMERIC_WORD)}),
items AS (SELECT row_number() OVER () AS item_no, coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark),
phrases AS (
    SELECT DISTINCT item_id, least(n_words, 13) AS width, string_agg(word, ' ') OVER thirteen AS phrase
    FROM ({_tokenize_sql("items", "item_no, item_id", ALPHANUMERIC_WORD)})
    WINDOW thirteen AS (PARTITION BY item_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY place + width - 1 <= n_words),
passages AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER ahead AS phrase
    FROM words, (SELECT DISTINCT width FROM phrases)
    WINDOW ahead AS (PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM passages JOIN phrases USING (width, phrase)),
sizes AS (SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN words USING (doc_id) GROUP BY ALL)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

REPEATED_PASSAGE_REPORT = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, place, md5_number(content[place + 1 : place + 400]) AS digest
    FROM (SELECT doc_id, content, unnest(range(n_bytes - 399)) AS place FROM texts)),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1),
stops AS (SELECT doc_id, place FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts),
gaps AS (
    SELECT doc_id, lag(place + 400, 1, 0) OVER (PARTITION BY doc_id ORDER BY place) AS since, place FROM stops
    QUALIFY since < place OR since = 0)
SELECT doc_id, n_bytes, n_bytes - sum(place - since)::BIGINT AS n_removed,
       count(*) FILTER (place < n_bytes) AS n_spans,
       sha256(unhex(string_agg(hex(content[since + 1 : place]), '' ORDER BY place))) AS kept_sha256
FROM texts JOIN gaps USING (doc_id) GROUP BY doc_id, n_bytes
"""

HIDDEN_HTML_PATTERN = (
    r"!--.*?(-->|\z)|script\b.*?(</script\s*>|\z)|style\b.*?(</style\s*>|\z)"
)

PAGES_WITHOUT_BOILERPLATE = rf"""
WITH bare AS (
    SELECT page_id, nullif(lower(regexp_extract(url, '{HOST_PATTERN}', 1)), '') AS host,
           regexp_replace(html, '(?is)<({HIDDEN_HTML_PATTERN}|/?({"|".join(BLOCK_ELEMENTS)})\b[^<>]*>)', chr(10), 'g') AS broken,
           string_split({_unescape_html_sql(f"regexp_replace(broken, '{OTHER_TAG_PATTERN}', '', 'g')")}, chr(10)) AS lines,
           count(*) OVER (PARTITION BY host) AS host_pages
    FROM pages),
numbered AS (
    SELECT page_id, host, host_pages, trim(unnest(lines), e' \t\r') AS line, generate_subscripts(lines, 1) AS place
    FROM bare),
judged AS (
    SELECT page_id, line, place, count(DISTINCT page_id) OVER (PARTITION BY host, line) AS n_pages,
           host IS NOT NULL AND n_pages >= 3 AND 10 * n_pages > host_pages AS dropped
    FROM numbered WHERE line <> '')
SELECT page_id, host, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
       count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM bare LEFT JOIN judged USING (page_id) GROUP BY page_id, host
"""
