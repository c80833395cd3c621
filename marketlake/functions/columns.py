"""Shared column expressions and window specifications.

Rounding follows the price quote convention: scale, round half away from zero and scale back, all in double precision.
This differs from Spark's `round(value, digits)`, which uses decimal arithmetic and rounds 1.005 to 1.01, not 1.0.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# `round` converts every value to a decimal string, so use it only for exact ties, which `rint` rounds to even.
# Adding zero normalises -0.0 to 0.0.
_ROUND_SQL_TEMPLATE = "IF(abs({x} - rint({x})) = 0.5D, round({x}), rint({x}) + 0D)"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def round_to_integer(expr: str) -> Column:
    """Round a column or SQL expression to the nearest integer, returned as a double."""
    return F.expr(_ROUND_SQL_TEMPLATE.format(x=f"({expr})"))


def round_to_digits(expr: str, digits: int) -> Column:
    """Round a column or SQL expression to `digits` decimal places."""
    return F.expr(rounding_sql(expr, digits))


def rounding_sql(expr: str, digits: int) -> str:
    """Return the `round_to_digits` expression as a SQL string, for use in views."""
    return _ROUND_SQL_TEMPLATE.format(x=f"({expr}) * 1E{digits}") + f" / 1E{digits}"


def daily_symbol_window() -> WindowSpec:
    """Partition by symbol and order by date. With one row per date, partition size is bounded by the date range."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set the frame to the whole partition. Keeping the ordering lets Spark share one pass with cumulative frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
