"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.queries import sql
from marketlake.schemas import Table
from marketlake.store import TableVersion, Store

day = date.fromisoformat
time = datetime.fromisoformat


def make_arrow_table(schema: Table | str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        schema.schema if isinstance(schema, Table) else schema,
    )


def append_landing_file(folder: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Append rows to a landing table as a new Parquet part file."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tree(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def make_bar(
    symbol: str,
    bar_time: str,
    close: float,
    volume: int | None = 100,
    **overrides: float | None,
) -> tuple:
    """Build a daily bar, or a minute bar if `bar_time` includes a time of day. Prices default to the close."""
    values = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "amount": close * (volume or 0),
    } | overrides
    return (
        symbol,
        *values.values(),
        volume,
        time(bar_time) if " " in bar_time else day(bar_time),
    )


def make_action(
    seq: int,
    category: int,
    symbol: str,
    action_date: str,
    c1=0.0,
    c2=0.0,
    c3=0.0,
    c4=0.0,
) -> tuple:
    return (
        seq,
        category,
        symbol,
        day(action_date),
        float(c1),
        float(c2),
        float(c3),
        float(c4),
    )


def make_tick(
    symbol: str,
    event_time: str,
    seq: int,
    price: float | None,
    volume: int | None = 100,
) -> tuple:
    return symbol, time(event_time), seq, price, volume


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_rows_equal(
    actual, expected, relative: float = 1e-9, absolute: float = 1e-12
) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats may differ within the tolerances."""

    def null_safe_sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, f"{value + 0.0:.6e}" if isinstance(value, float) else value)
            for value in row
        )

    def values_match(a, b) -> bool:
        both_numeric = isinstance(a, float) and isinstance(b, int | float)
        return (
            math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
            if both_numeric
            else a == b
        )

    actual, expected = to_tuples(actual), to_tuples(expected)
    assert len(actual) == len(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def row_sort_key(row: tuple) -> tuple:
        exact_values = [value for i, value in enumerate(row) if i not in float_indices]
        return null_safe_sort_key(
            (
                *exact_values,
                *(
                    row[i] if row[i] is None else float(row[i])
                    for i in sorted(float_indices)
                ),
            )
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@cache
def landed(folder: str, table: Table) -> list[tuple]:
    """Read the rows of a landing table without Spark."""
    return to_tuples(
        pq.read_table(f"{folder}/{table.name}.parquet", columns=table.columns)
    )


@cache
def by_sql(folder: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def read_rows_written_since(
    store: Store, table: Table, version: TableVersion
) -> DataFrame:
    """Return all rows written to a table after the given version."""
    return (
        store.spark.table(f"{store.register(table)}_batches")
        .where(f"batch > {version.last}")
        .select(table.columns)
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
