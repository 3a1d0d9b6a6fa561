"""Parse the text fields of raw input lines into typed values. Invalid fields become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite

# Validate with regexes because Spark's casts also accept values such as "4d", "0x1p2" and "NaN".
# Possessive quantifiers prevent backtracking, so a very long field is rejected in one pass.
INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
DECIMAL_PATTERN = (
    r"\A[ \t]*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)

# Larger values are assumed to be milliseconds or corrupt data and are rejected.
MAX_UNIX_SECONDS = 9_999_999_999


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit decimal integer, allowing a sign, leading zeros and surrounding spaces or tabs."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("long"))


def parse_double(field: Column) -> Column:
    """Parse a finite decimal number with an optional decimal point and exponent."""
    value = field.try_cast("double")
    return F.when(field.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_timestamp(field: Column) -> Column:
    """Parse integer Unix seconds into a timestamp."""
    seconds = parse_integer(field)
    return F.when(seconds.between(0, MAX_UNIX_SECONDS), F.timestamp_seconds(seconds))


def parse_genres(genres: Column) -> Column:
    """Split a pipe-delimited field into distinct, non-empty genre names, trimmed and lowercased."""
    names = F.transform(F.split(genres, r"\|"), lambda name: F.lower(F.trim(name)))
    return F.array_remove(F.array_distinct(names), "")
