"""Multiplication of a sparse matrix by tall-and-skinny dense matrices, all stored as DataFrames."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, sequence, transform

from tagtally.operators.skew import HotKeys


def build_vector(width: int, element_fn: Callable[[Column], Column]) -> Column:
    """Build an array of ``width`` elements by applying ``element_fn`` to each index."""
    return transform(sequence(lit(0), lit(width - 1)), element_fn)


def vector_sum(width: int, term: str = "vector[{0}]") -> Column:
    """Return an element-wise sum aggregate of the SQL template ``term`` over ``width`` indices."""
    sums = ", ".join(f"sum({term.format(index)})" for index in range(width))
    return expr(f"array({sums})").alias("vector")


def column_sums(
    vectors: DataFrame, width: int, term: str = "vector[{0}]"
) -> np.ndarray:
    """Compute ``vector_sum`` over the whole DataFrame, returning zeros if it is empty."""
    return np.nan_to_num(
        np.array(vectors.agg(vector_sum(width, term)).first()[0], float)
    )


class SparseMatrix:
    """A coordinate-format matrix backed by materialized ``entries`` with a ``value`` column.

    ``rows`` and ``columns`` name the index columns. Dense rows and columns are spread across many
    tasks to avoid skew.
    """

    def __init__(self, entries: DataFrame, rows: str, columns: str):
        self._entries, self._rows = entries, rows
        self._hot = HotKeys.of(entries, columns)

    def times(self, vectors: DataFrame, width: int) -> DataFrame:
        """Multiply by a dense matrix, given as one ``vector`` per column of this matrix."""
        terms = self._hot.join(self._entries, vectors, self._rows)
        return terms.groupBy(self._rows).agg(vector_sum(width, "value * vector[{0}]"))
