"""Table profiling: row counts, distinct counts and date coverage, with one row per table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import Table


def table_coverage(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct key count and date range. Empty tables report zeros and nulls."""
    profiles = (
        _profile_table(table, df, table.key, "key_count")
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def table_summary(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct symbol count and date range, with nulls where the column is missing."""
    profiles = (
        _profile_table(
            table,
            df,
            [name for name in table.columns if name.endswith("symbol")],
            "symbols",
        )
        for table, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _profile_table(
    table: Table, df: DataFrame, distinct_cols: Sequence[str], count_alias: str
) -> DataFrame:
    row_date = F.to_date(table.time) if table.time else F.lit(None).cast("date")
    distinct_count = (
        F.count_distinct(*distinct_cols)
        if distinct_cols
        else F.lit(None).cast("bigint")
    )
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        distinct_count.alias(count_alias),
        F.min(row_date).alias("first_date"),
        F.max(row_date).alias("last_date"),
    )
