"""Value at risk (VaR) of sector portfolios by historical simulation, backtested against actual losses.

Joining each day's holdings to 250 historical scenarios would produce 250 rows per member and day. Over a span of days,
the same result is one matrix product of the members' weights and returns. Each stock's span is therefore shuffled as a
single row of arrays, each task multiplies a bounded chunk of a sector's members, and the partial results are summed.
This avoids skew by spreading even a market-wide sector across many tasks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.times import date_array
from marketlake.runtime import checkpoint, checkpoint_with_metrics

MEMBERS_PER_CHUNK = 2000

# A loss must exceed the VaR by more than floating-point error to count as a breach.
_EPSILON = 1e-9


def compute_sector_value_at_risk(
    returns: DataFrame,
    members: DataFrame,
    confidence_levels: Sequence[int] = (95, 99),
    lookback_days: int = 250,
    min_days: int = 60,
    members_per_chunk: int = MEMBERS_PER_CHUNK,
) -> DataFrame:
    """Compute VaR, expected shortfall, actual loss and a breach flag per sector, date and confidence level (percent).

    A portfolio holds the members with a positive weight on its date. Its `scenarios` are the preceding trading days,
    at most `lookback_days` and at least `min_days`; a member's missing return counts as zero. VaR is the k-th largest
    scenario loss and expected shortfall is the mean of the k largest, where
    k = ceil(scenarios * (100 - confidence) / 100).
    """
    projected = returns.select("symbol", "date", "ret", "weight")
    returns, (dates,) = checkpoint_with_metrics(projected, dates=F.collect_set("date"))
    # Small enough to broadcast: one row per trading day.
    calendar = F.broadcast(
        returns.sparkSession.range(1).select(
            F.posexplode(date_array(dates)).alias("day", "date")
        )
    )
    simulated_losses = _simulate_historical_losses(
        returns.join(calendar, "date"), members, lookback_days, members_per_chunk
    )

    num_scenarios = F.least("day", F.lit(lookback_days))
    tail = F.col("tail")
    tail_size = F.ceil(num_scenarios * (100 - F.col("confidence")) / 100).cast("int")
    value_at_risk = F.element_at(tail, -1)
    actual_loss = F.element_at("losses", -1)
    return (
        simulated_losses.filter(F.col("day") >= min_days)
        .withColumn(
            "worst_first",
            F.sort_array(
                F.slice("losses", lookback_days + 1 - num_scenarios, num_scenarios),
                asc=False,
            ),
        )
        .withColumn("confidence", F.explode(F.lit(list(confidence_levels))))
        .withColumn("tail", F.slice("worst_first", 1, tail_size))
        .join(calendar, "day")
        .select(
            "block_code",
            "date",
            "confidence",
            num_scenarios.cast("bigint").alias("scenarios"),
            value_at_risk.alias("value_at_risk"),
            (
                F.aggregate(tail, F.lit(0.0), lambda acc, loss: acc + loss) / tail_size
            ).alias("expected_shortfall"),
            actual_loss.alias("actual_loss"),
            (actual_loss - value_at_risk > _EPSILON).alias("breach"),
        )
    )


def _simulate_historical_losses(
    returns: DataFrame, members: DataFrame, lookback_days: int, members_per_chunk: int
) -> DataFrame:
    """Per sector and trading `day`, compute its holdings' `losses` on the previous `lookback_days` and the day itself."""

    def simulate_chunk(key: tuple, stocks: pa.Table) -> pa.Table:
        first_day = key[1].as_py() * lookback_days
        histories = stocks["history"].combine_chunks()
        stock_idx = pc.list_parent_indices(histories).to_numpy()
        entries = histories.flatten()
        rets, weights = np.zeros((2, len(stocks), 2 * lookback_days))
        matrix_idx = stock_idx, entries.field("day").to_numpy() - (
            first_day - lookback_days
        )
        rets[matrix_idx], weights[matrix_idx] = (
            entries.field("ret").to_numpy(),
            entries.field("weight").to_numpy(),
        )
        holdings = np.maximum(weights[:, lookback_days:], 0).T
        active_days = np.flatnonzero(holdings.any(axis=1))
        gains = np.take_along_axis(
            holdings[active_days] @ rets,
            active_days[:, None] + np.arange(lookback_days + 1),
            axis=1,
        )
        return pa.table(
            {
                "block_code": pa.repeat(key[0], len(active_days)),
                "day": pa.array(first_day + active_days, pa.int32()),
                "value": holdings[active_days].sum(axis=1),
                "gains": pa.FixedSizeListArray.from_arrays(
                    gains.ravel(), lookback_days + 1
                ).cast(pa.list_(pa.float64())),
            }
        )

    def add_arrays(acc: Column, values: Column) -> Column:
        return F.zip_with(acc, values, lambda a, b: a + b)

    members = checkpoint(members.withColumnRenamed("stock_symbol", "symbol"))
    chunk_counts = members.groupBy("block_code").agg(
        F.ceil(F.count("*") / members_per_chunk).alias("parts")
    )
    salted_members = members.join(chunk_counts, "block_code").withColumn(
        "part", F.pmod(F.xxhash64("symbol"), F.col("parts"))
    )
    # Each return row feeds the holdings of its own span of days, and the scenarios of that span and the next.
    span_id = F.floor(F.col("day") / lookback_days)
    total_gains = F.aggregate(
        F.slice("gains", 2, F.size("gains")), F.col("gains")[0], add_arrays
    )
    return (
        returns.repartition("symbol")
        .withColumn("span", F.explode(F.array(span_id, span_id + 1)))
        .groupBy("symbol", "span")
        .agg(F.collect_list(F.struct("day", "ret", "weight")).alias("history"))
        .join(salted_members, "symbol")
        .groupBy("block_code", "span", "part")
        .applyInArrow(
            simulate_chunk,
            "block_code string, day int, value double, gains array<double>",
        )
        .groupBy("block_code", "day")
        .agg(F.sum("value").alias("value"), F.collect_list("gains").alias("gains"))
        .select(
            "block_code",
            "day",
            F.transform(total_gains, lambda gain: 0.0 - gain / F.col("value")).alias(
                "losses"
            ),
        )
    )
