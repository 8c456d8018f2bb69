"""Double-precision vector arithmetic on fixed-length array columns.

Sums are unrolled because Spark generates code for plain arithmetic but interprets
``aggregate`` and ``zip_with``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare similarities and gains at nine decimals so that floating-point error does not break ties.
COMPARISON_SCALE = 1e9

_TERMS_PER_CHUNK = 16


def _sum_terms(terms: Iterable[str]) -> Column:
    terms = list(terms) or ["0D"]
    # Parenthesize the terms in chunks to keep the expression tree shallow for long vectors.
    chunks = (
        terms[i : i + _TERMS_PER_CHUNK] for i in range(0, len(terms), _TERMS_PER_CHUNK)
    )
    return F.expr(" + ".join(f"({' + '.join(chunk)})" for chunk in chunks))


def dot(left: str, right: str, rank: int) -> Column:
    return _sum_terms(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank))


def cosine(left: str, right: str, rank: int) -> Column:
    """Return the cosine similarity, or null if either vector is all zeros."""
    norm_product = F.sqrt(dot(left, left, rank)) * F.sqrt(dot(right, right, rank))
    return F.try_divide(dot(left, right, rank), norm_product)


def distance(left: str, right: str, rank: int) -> Column:
    return F.sqrt(
        _sum_terms(f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(rank))
    )


def is_nonzero_vector(vector: str) -> Column:
    """Check that the vector has at least one nonzero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that compares values rounded to nine decimal places."""
    return F.rint(value * COMPARISON_SCALE)


def aggregate_elementwise(agg_func: str, vector: str, length: int) -> Column:
    """Apply an aggregate function such as ``sum`` element-wise to an array column."""
    return F.expr(
        f"array({', '.join(f'{agg_func}({vector}[{i}])' for i in range(length))})"
    )
