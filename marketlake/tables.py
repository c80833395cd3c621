"""Spark catalog definitions for a store's tables and views, and the physical layout used for writes."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.columns import all_of
from marketlake.schemas import Table

_VERSION_SCHEMA = "struct<last int, skipped array<int>, since map<string, int>>"
_MANIFEST_SCHEMA = f"editions map<string, {_VERSION_SCHEMA}>, notes map<string, string>"
# A filter on the sort column skips whole Parquet pages. A default page has 20,000 rows, a year of data for eighty
# symbols, so stocks and funds would share pages. A page of this size holds a year of data for about two symbols.
_BUCKET_PAGE_ROWS = 512


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a view. Unlike CREATE OR REPLACE, this keeps the view available to concurrent readers."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def publish(spark: SparkSession, database: str, root: str, state: str) -> None:
    """Publish the JSON manifest `state` as the single-row view `published`, atomically switching all other views."""
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE {database} LOCATION {_quote_sql_string(root + '/_database')}"
        )
    manifest_query = (
        f"SELECT from_json({_quote_sql_string(state)}, '{_MANIFEST_SCHEMA}') AS state"
    )
    define_view(
        spark,
        f"{database}.published",
        f"SELECT state.editions, state.notes FROM ({manifest_query})",
    )


def define_table(
    spark: SparkSession, database: str, root: str, table: Table, buckets: int
) -> None:
    """Create the backing table for all batches if it does not exist, and define the view of published batches."""
    name = f"{database}.{table.name}"
    layout = f"PARTITIONED BY ({', '.join(['batch', *table.partitioning])})"
    if table.bucketed:
        layout += f" CLUSTERED BY ({table.key[0]}) SORTED BY ({', '.join(table.key)}) INTO {buckets} BUCKETS"
        layout += f" OPTIONS ('parquet.page.row.count.limit' = '{_BUCKET_PAGE_ROWS}')"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_batches ({_get_storage_schema(table)}) USING parquet {layout} "
        f"LOCATION {_quote_sql_string(root + '/' + table.name)}"
    )
    define_view(
        spark,
        name,
        _build_version_query(
            name, table, f"(SELECT editions['{table.name}'] FROM {database}.published)"
        ),
    )


def read_table_version(
    spark: SparkSession, name: str, table: Table, edition: str
) -> DataFrame:
    """Read the table, including its partition columns, at the version given as JSON in `edition`."""
    return spark.sql(
        _build_version_query(
            name, table, f"from_json({_quote_sql_string(edition)}, '{_VERSION_SCHEMA}')"
        )
    )


def laid_out(rows: DataFrame, table: Table, batch: int, buckets: int) -> DataFrame:
    """Prepare rows for insertion: add partition columns, repartition to limit the file count, and sort by key."""
    partition_cols = {"batch": F.lit(batch)} | {
        column: F.expr(sql) for column, (_, sql) in table.partitioning.items()
    }
    schema = StructType.fromDDL(_get_storage_schema(table))
    rows = rows.withColumns(partition_cols).select(schema.names).to(schema)
    if table.bucketed:
        # Spark skips this shuffle if the input is already partitioned this way, and it sorts each bucket itself.
        return rows.repartition(buckets, table.key[0])
    if table.partitioning:
        # With a rebalance hint, adaptive query execution coalesces small partitions and splits large ones.
        rows = rows.hint("rebalance", *table.partitioning)
    # Do not sort by the constant batch column, or the writer substitutes its own sort, which omits the key.
    return rows.sortWithinPartitions(*table.partitioning, *table.key)


def partition_expr(table: Table) -> Column:
    """Return an expression for a row's partition name."""
    return F.concat_ws("/", *(F.expr(sql) for _, sql in table.partitioning.values()))


def slice_predicate(table: Table, slices: Collection[int | date | str]) -> Column:
    """Return a predicate matching rows in any of `slices`, which must all have the same depth.

    The filter on each level is pushed down to the scan.
    """
    names = list(map(str, slices))
    if not names:
        return F.lit(False)
    values = dict(zip(table.levels, zip(*map(table.slice_values, names))))
    return all_of(
        [
            *(F.col(level).isin(*values[level]) for level in values),
            F.concat_ws("/", *values).isin(names),
        ]
    )


def partitions(spark: SparkSession, name: str) -> list[str]:
    """List the partition paths registered in the catalog for all batches, such as `batch=7/year=2025`."""
    return [path for (path,) in spark.sql(f"SHOW PARTITIONS {name}_batches").collect()]


def latest_date(spark: SparkSession, name: str, table: Table) -> date | None:
    """Return the latest date in a table's view. Periods are scanned newest first, so usually only one is read."""
    column = "year" if table.period == "year" else "date"
    periods = {
        re.search(f"/{column}=([^/]*)", path)[1] for path in partitions(spark, name)
    }
    for period in sorted(
        periods, key=lambda period: (len(period), period), reverse=True
    ):
        if (
            latest := spark.table(name)
            .filter(F.col(column) == period)
            .agg(F.to_date(F.max(table.time)))
            .first()[0]
        ):
            return latest
    return None


def _build_version_query(name: str, table: Table, edition: str) -> str:
    """Build the query for the rows visible at version `edition`, given as a constant SQL expression."""

    def is_current(levels: list[str]) -> str:
        return f"batch >= coalesce(edition.since[concat_ws({', '.join([repr('/'), *levels])})], 0)"

    conditions = ["batch <= edition.last", "NOT array_contains(edition.skipped, batch)"]
    conditions += [
        is_current(table.levels[:depth]) for depth in range(len(table.partitioning) + 1)
    ]
    if table.bucketed:
        # The only row-level predicate. Spark optimizes it away unless a slice within a partition has been replaced.
        conditions.append(
            f"(array_join(map_keys(edition.since), '') NOT LIKE '%/%' OR {is_current(table.levels)})"
        )
    # Stating how the partition columns are derived lets Spark infer partition filters from a filter on a single date.
    derived_cols = {
        column: sql
        for column, (_, sql) in table.partitioning.items()
        if column not in table.columns
    }
    conditions += [f"{column} = {sql}" for column, sql in derived_cols.items()]
    subquery = f"(SELECT *, {edition} AS edition FROM {name}_batches)"
    return f"SELECT {', '.join([*table.columns, *derived_cols])} FROM {subquery} WHERE {' AND '.join(conditions)}"


def _get_storage_schema(table: Table) -> str:
    partition_types = {"batch": "int"} | {
        column: dtype for column, (dtype, _) in table.partitioning.items()
    }
    data_types = {
        column: dtype
        for column, dtype in table.types.items()
        if column not in partition_types
    }
    return ", ".join(
        f"{column} {dtype}" for column, dtype in (data_types | partition_types).items()
    )


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
