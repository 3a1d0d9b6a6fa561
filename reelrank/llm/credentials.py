"""Finding credentials in texts, including those whose parts look harmless one by one.

A short password, a user name or a host address is no finding on its own. It becomes one when a part
that completes it stands close by. Everything here is built from SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.spans import evaluate_once
from reelrank.llm.tables import get_texts_by_id
from reelrank.sources.workspace import materialize_large

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class Detector:
    """One kind of credential part.

    Matches of `pattern` are taken leftmost and without overlap. The part is the match's `group`, which
    must reach to the end of the match; it is dropped if it is shorter than `min_length`. A `weak` part is
    reported only beside a complementary one. If every match holds one of some `keywords`, in either case,
    naming them spares all other texts the pattern.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    keywords: tuple[str, ...] = ()


def build_assignment_detector(
    kind: str, role: str, names: str, value: str, min_length: int, weak: bool = False
) -> Detector:
    """A detector of values that are assigned to one of the space-separated `names`, in either case."""
    keywords = tuple(names.split())
    pattern = rf"""(?i)(?:{"|".join(keywords)})["']?\x20*[:=]\x20*["']?({value})"""
    return Detector(kind, role, pattern, 1, min_length, weak, keywords)


ANY_VALUE = r"""[^\s"',;]+"""
HOST_AND_PORT = r"[\w.-]+(?::\d+)?"

STRONG_DETECTORS = (
    build_assignment_detector(
        "assign",
        SECRET,
        "password passwd secret token api_key apikey",
        r"[A-Za-z0-9+/_.=-]+",
        12,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", keywords=("akia",)),
    Detector("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    build_assignment_detector(
        "password", SECRET, "password passwd pass pwd secret", ANY_VALUE, 4, weak=True
    ),
    Detector("key", SECRET, r"[A-Za-z0-9+/]{40,}={0,2}", weak=True),
    build_assignment_detector(
        "user",
        IDENTIFIER,
        "username user_name user_id user login client_id",
        ANY_VALUE,
        2,
        weak=True,
    ),
    build_assignment_detector(
        "host", ENDPOINT, "hostname host server", HOST_AND_PORT, 2, weak=True
    ),
    Detector(
        "url",
        ENDPOINT,
        rf"://(?:[^\s/@]+@)?({HOST_AND_PORT})",
        group=1,
        weak=True,
        keywords=("://",),
    ),
    Detector(
        "address",
        ENDPOINT,
        r"\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d+)?",
        weak=True,
    ),
)
BLANK_LINE_PATTERN = r"\n[\t\r\x20]*\n"


def scan_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = STRONG_DETECTORS + WEAK_DETECTORS,
    reach: int = 200,
    scope_boundary: str = BLANK_LINE_PATTERN,
) -> DataFrame:
    """(doc_id, findings): each document's (start, end, kind, weak, linked, match_start), by start, then detector.

    `start` is where the part itself begins, and `match_start` where its whole match does, such as at the
    name to which a secret is assigned.

    Positions count code points. A secret and an identifier or endpoint are `linked` if they lie in one
    scope (by default a paragraph) with at most `reach` characters between them. Strong parts are always
    reported; weak ones only if linked, and not where an earlier detector of their role has the same span.

    A null or empty text has no findings. Rows without an id are left out, rows that share an id count
    once (with their greatest text), and other columns are ignored.
    """
    texts = get_texts_by_id(docs)
    parts = materialize_large(
        _extract_credential_parts(
            texts, [*detectors, Detector(BOUNDARY, BOUNDARY, scope_boundary)]
        )
    )
    judged = parts.join(
        _find_linked_parts(parts, reach), ["doc_id", "detector", "start"], "left"
    ).fillna({"linked": False})
    finding = F.struct(
        "start", "detector", "end", "kind", "weak", "linked", "match_start"
    )
    in_order = F.transform(
        F.sort_array(F.collect_list(finding)), lambda one: one.dropFields("detector")
    )
    found = (
        judged.filter(F.col("linked") | ~F.col("weak"))
        .groupBy("doc_id")
        .agg(in_order.alias("findings"))
    )
    every = texts.select("doc_id").join(found, "doc_id", "left")
    return every.withColumn("findings", F.coalesce("findings", F.array()))


def _find_matches(number: int, detector: Detector) -> Column:
    """For each match in `text`, its length, its part's, and how far its end lies beyond that of the match before."""

    def lengths(pieces: Column) -> Column:
        return F.transform(pieces, lambda piece: F.length(piece))

    def describe(match: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(number).alias("detector"),
            ordinal.alias("ordinal"),
            (match["gap"] + match["whole"]).alias("advance"),
            match["part"].alias("length"),
            match["whole"].alias("whole"),
        )

    def measure(wholes: Column) -> Column:
        gaps = F.slice(F.split("text", detector.pattern), 1, F.size(wholes))
        parts = (
            F.regexp_extract_all("text", F.lit(detector.pattern), detector.group)
            if detector.group
            else wholes
        )
        sizes = F.arrays_zip(
            lengths(gaps).alias("gap"),
            lengths(wholes).alias("whole"),
            lengths(parts).alias("part"),
        )
        return F.when(F.size(wholes) > 0, F.transform(sizes, describe)).otherwise(
            F.array()
        )

    matches = evaluate_once(
        F.regexp_extract_all("text", F.lit(detector.pattern), 0), measure
    )
    if not detector.keywords:
        return matches
    may_match = F.exists(
        F.lit(list(detector.keywords)),
        lambda keyword: F.col("lowered").contains(keyword),
    )
    return F.when(may_match, matches).otherwise(F.array())


def _extract_credential_parts(
    texts: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """A row for each part, with its position and the number of its scope. No text is shuffled."""

    def setting(name: str) -> Column:
        return F.lit([getattr(detector, name) for detector in detectors])[
            F.col("detector")
        ].alias(name)

    lowered = texts.withColumn("lowered", F.lower("text"))
    matches = lowered.select(
        "doc_id",
        F.inline(F.concat(*(_find_matches(*entry) for entry in enumerate(detectors)))),
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "detector").orderBy("ordinal")
    )
    starts = (end - F.col("length")).alias("start"), (end - F.col("whole")).alias(
        "match_start"
    )
    placed = (
        matches.repartition("doc_id")
        .select("doc_id", "detector", "length", *starts, end.alias("end"))
        .filter(F.col("length") >= setting("min_length"))
        .select("*", setting("kind"), setting("role"), setting("weak"))
    )
    earliest = F.min("detector").over(
        Window.partitionBy("doc_id", "start", "end", "role")
    )
    is_boundary = F.col("role") == BOUNDARY
    scope = F.count_if(is_boundary).over(Window.partitionBy("doc_id").orderBy("start"))
    scoped = placed.withColumns(
        {"scope": scope, "redundant": F.col("weak") & (F.col("detector") > earliest)}
    )
    return scoped.filter(~is_boundary & ~F.col("redundant"))


def _find_linked_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The parts that have a complementary part within reach.

    This is an interval join on stretches of text as wide as the reach. A part meets only those that start
    in the stretch where it ends or in the next, so the work per part is bounded however long its scope is.
    """

    def stretch(position: str) -> Column:
        return F.floor(F.col(position) / (reach + 1))

    part = F.struct(
        "detector", "start", "end", (F.col("role") == SECRET).alias("is_secret")
    )
    ahead = F.explode(F.array(stretch("end"), stretch("end") + 1))
    earlier = parts.select(
        "doc_id", "scope", ahead.alias("stretch"), part.alias("earlier")
    )
    later = parts.select(
        "doc_id", "scope", stretch("start").alias("stretch"), part.alias("later")
    )
    close = (F.col("later.start") - F.col("earlier.end")).between(0, reach)
    complementary = F.col("earlier.is_secret") != F.col("later.is_secret")
    pairs = earlier.join(later, ["doc_id", "scope", "stretch"]).filter(
        close & complementary
    )
    both = pairs.select("doc_id", F.inline(F.array("earlier", "later")))
    return both.select(
        "doc_id", "detector", "start", F.lit(True).alias("linked")
    ).distinct()
