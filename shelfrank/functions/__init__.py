"""Row-level helper functions.

Scalar helpers take and return Spark SQL expression strings. They compose like ordinary functions, and an
entire projection is sent to the JVM in one call. `matrices` contains the executor-side NumPy helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns, for methods that have no `selectExpr` counterpart."""
    return [F.expr(expression) for expression in expressions]
