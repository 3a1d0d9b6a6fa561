"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.inputs import create_dataframe

SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo né nü 語".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count row start end label position score rate lines host kind key wanted guess segment n_copies n_words _salt a.b"
).split()


def words(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, n_words, syllables))


def create_test_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra map columns, which Spark can neither sort nor hash."""
    df = create_dataframe(spark, rows, schema).repartition(3)
    dummy_map = F.create_map(F.lit("made"), F.lit("up"))
    return df.withColumns(
        {name: dummy_map for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_test_df(spark, list(rows), "doc_id BIGINT, text STRING")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def find_true_runs(mask) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each run of true values."""
    boundaries = [
        i
        for i, (prev, curr) in enumerate(zip([False, *mask], [*mask, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def collect_values_by_id(df: DataFrame) -> dict:
    return {key: row[1:] for key, row in collect_by_id(df).items()}


def apply_random_edits(original: list[str], seed: int, n_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions, and return the resulting text."""
    rng, edited = random.Random(seed), list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(
            rng.random(), rng.randrange(2)
        )
    return " ".join(edited)
