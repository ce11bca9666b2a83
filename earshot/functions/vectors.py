"""Double-precision vector operations on short fixed-length array columns.

The expressions are unrolled because Spark generates code for element access but interprets
``zip_with`` and ``aggregate``. Terms are summed left to right, so equal vectors give identical
results.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_repeat, col, expr, lit, sqrt, try_divide


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns, or null if either is null."""
    terms = (f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(rank))
    return expr(" + ".join(terms))


def norm(vector: str, rank: int) -> Column:
    """Return the L2 norm of an array column."""
    return sqrt(dot(vector, vector, rank))


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two array columns."""
    diffs = (f"(double(`{left}`[{i}]) - `{right}`[{i}])" for i in range(rank))
    return sqrt(expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale a non-zero array column to unit norm."""
    l2_norm = norm(vector, rank)
    return array(*[try_divide(col(vector)[i], l2_norm) for i in range(rank)])


def zeros(rank: int) -> Column:
    """Return a zero vector with ``rank`` elements."""
    return array_repeat(lit(0).cast("float"), rank)
