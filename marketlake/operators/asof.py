"""As-of joins in a single window pass. An inequality join would pair every row with every event for its symbol."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import cumulative_window


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each row to its symbol's latest event on or before its date. Unmatched rows get null event columns.

    With `direction="forward"`, match the first event on or after the date. Both inputs need `symbol` and `date`.
    Reduce each to one row per symbol and date first, so window partition size is bounded by the number of dates.
    """
    value_cols = [name for name in events.columns if name not in ("symbol", "date")]
    date_order = F.asc("date") if direction == "backward" else F.desc("date")
    events_first_window = Window.partitionBy("symbol").orderBy(date_order, "_is_row")
    return (
        rows.unionByName(
            events.select("symbol", "date", F.struct(*value_cols).alias("_event")),
            allowMissingColumns=True,
        )
        .withColumn("_is_row", F.isnull("_event"))
        .withColumn(
            "_match",
            F.last("_event", ignorenulls=True).over(
                cumulative_window(events_first_window)
            ),
        )
        .filter(F.col("_is_row"))
        .select(*rows.columns, "_match.*")
    )
