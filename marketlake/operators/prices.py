"""Price views: unadjusted (bfq), backward-adjusted (hfq) and forward-adjusted (qfq).

Backward adjustment is anchored to the first bar, forward adjustment to the latest. A new corporate action changes
every earlier forward-adjusted price but no earlier backward factor, so only backward factors are stored.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    daily_symbol_window,
    rounding_sql,
    unbounded_window,
)
from marketlake.operators.adjust import derive_history
from marketlake.schemas import PRICE_COLUMNS

Adjustment = Literal["bfq", "hfq", "qfq"]

ADJUSTMENTS = ("bfq", "hfq", "qfq")
PRICE_DIGITS = {"stock": 2, "etf": 3}

# The formulas are SQL strings so that the SQL view definitions can reuse them.
_FORMULAS = {
    "hfq": "{price} * hfq_factor",
    "qfq": "try_divide({price} * hfq_factor, latest_factor)",
}
_QFQ_FACTOR = "try_divide(hfq_factor, latest_factor) AS qfq_factor"
_FACTOR_COLUMNS = {
    "bfq": ["hfq_factor", _QFQ_FACTOR],
    "hfq": ["hfq_factor"],
    "qfq": [_QFQ_FACTOR],
}
_UNADJUSTED_COLUMNS = (
    "volume",
    "amount",
    "turnover",
    "floatmv",
    "totalmv",
    "change_pct",
    "amplitude",
)


def build_price_columns(security_class: str, adjustment: Adjustment) -> list[str]:
    """Build a price view's SQL expressions from bar columns, metrics, `hfq_factor` and `latest_factor`.

    Forward-adjusted values are null if the latest factor is 0.
    """

    def price_sql(column: str) -> str:
        if adjustment == "bfq":
            return column
        return (
            rounding_sql(
                _FORMULAS[adjustment].format(price=column), PRICE_DIGITS[security_class]
            )
            + f" AS {column}"
        )

    return [
        "symbol",
        "date",
        *map(price_sql, (*PRICE_COLUMNS, "preclose")),
        *_UNADJUSTED_COLUMNS,
        *_FACTOR_COLUMNS[adjustment],
    ]


def with_latest_factor(history: DataFrame) -> DataFrame:
    """Add `latest_factor`, the factor of the symbol's last bar."""
    return history.withColumn(
        "latest_factor",
        F.last("hfq_factor").over(unbounded_window(daily_symbol_window())),
    )


def compute_adjusted_prices(
    bars: DataFrame, actions: DataFrame, security_class: str, adjustment: Adjustment
) -> DataFrame:
    """Compute a price view directly from deduplicated bars and corporate actions, without a store."""
    history = with_latest_factor(derive_history(bars, actions, [security_class]))
    return history.selectExpr(*build_price_columns(security_class, adjustment))


def latest_factors(factors: DataFrame) -> DataFrame:
    """Return each symbol's latest `date` and its `latest_factor`, the divisor for forward adjustment."""
    return factors.groupBy("symbol").agg(
        F.max("date").alias("date"),
        F.max_by("hfq_factor", "date").alias("latest_factor"),
    )
