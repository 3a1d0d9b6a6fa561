"""Double-precision vector arithmetic on array columns of known length.

Sums are unrolled term by term to benefit from Spark's code generation, because `zip_with` and
`aggregate` are interpreted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    terms = (f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(rank))
    return F.expr(" + ".join(["0D", *terms]))


def ragged_dot(left: str, right: str, max_rank: int) -> Column:
    """Compute the dot product of variable-length vectors, treating missing elements as zero."""
    terms = (
        f"zeroifnull(double(get(`{left}`, {i})) * double(get(`{right}`, {i})))"
        for i in range(max_rank)
    )
    return F.expr(" + ".join(terms))


def divide_vector(vector: str, divisor: str, rank: int) -> Column:
    return F.array(
        *(F.expr(f"double(`{vector}`[{i}]) / `{divisor}`") for i in range(rank))
    )


def squared_distance(left: str, right: str, rank: int) -> Column:
    terms = (
        f"pow(double(`{left}`[{i}]) - double(`{right}`[{i}]), 2)" for i in range(rank)
    )
    return F.expr(" + ".join(["0D", *terms]))


def mean_vector(vector: str, rank: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.array(*(F.expr(f"avg(`{vector}`[{i}])") for i in range(rank)))
