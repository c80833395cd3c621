"""Read and write CSV files with a header row, using a table's declared schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import cumulative_window
from marketlake.functions.times import format_wall_clock, parse_wall_clock
from marketlake.runtime import checkpoint_with_metrics
from marketlake.schemas import Table
from marketlake.sources.trees import get_scan_roots

CHUNK_LINES = 4096

_TIMESTAMP_TYPE = "timestamp_ntz"
# Spark's casts also accept padding, type suffixes and partial dates, which would let malformed fields pass validation.
_VALUE_PATTERNS = {
    "double": r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "int": r"\A[+-]?[0-9]+\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
# A quoted field must end with a closing quote. Spark's parser would read an unclosed field to the end of the line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trip losslessly through `read_csv`.

    Dates are written as YYYY-MM-DD and timestamps as RFC 3339 with the exchange's UTC offset. Nulls become empty
    fields and empty strings become a pair of quotes. Binary values are hex-encoded and nested values are written as JSON.
    """
    encoded_columns = {
        name: _to_text(name, dtype)
        for name, dtype in df.dtypes
        if _needs_text_encoding(dtype)
    }
    df.withColumns(encoded_columns).write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, table: Table, keep_text: Collection[str] = ()
) -> DataFrame:
    """Read a directory of CSV files with a table's schema. A mismatched header or invalid value fails the job.

    Large files are read in parallel. Spark can only split files without multiline fields, so an initial scan counts
    the lines with unbalanced quotes. If there are any, records are reassembled from their lines before parsing.
    The raw text of each timestamp column in `keep_text` is also returned, as `<column>_text`.
    """

    def parse_or_fail(name: str, dtype: str) -> Column:
        text = F.col(name)
        return F.coalesce(
            _from_text(text, dtype),
            F.assert_true(text.isNull(), F.concat(F.lit(f"bad {name}: "), text)),
        )

    schema = ", ".join(
        f"{name} {'string' if _needs_text_encoding(dtype) else dtype}"
        for name, dtype in table.types.items()
    )
    # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
    options = _CSV_OPTIONS | {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\0",
    }
    parsed_columns = {
        name: parse_or_fail(name, dtype)
        for name, dtype in table.types.items()
        if _needs_text_encoding(dtype)
    }
    raw_columns = {f"{name}_text": F.col(name) for name in keep_text}

    lines = _read_lines_by_split(spark.read, folder)
    lines = lines.withColumn(
        "toggles",
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))) % 2,
    )
    embedded_breaks = F.col("toggles") + F.substring(
        "value", 1, F.length("value") - 1
    ).contains("\r").cast("int")
    split_stats = lines.groupBy("path", "split").agg(
        F.sum("toggles").alias("in_split"), F.sum(embedded_breaks).alias("breaks")
    )
    split_stats, metrics = checkpoint_with_metrics(split_stats, breaks=F.sum("breaks"))
    if metrics.breaks:
        fields = F.from_csv(
            "record", schema, {name: str(value) for name, value in options.items()}
        )
        df = _assemble_records(lines, split_stats, table).select(
            F.inline(F.array(fields))
        )
    else:
        df = spark.read.schema(schema).options(**options).csv(folder)
    return df.withColumns(parsed_columns | raw_columns)


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the non-blank lines of a directory's CSV files, in the same format as `split_file_lines`.

    Large files are read in parallel. Lines are numbered within each input split, starting from the split's byte
    offset, so line numbers increase monotonically within a file.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    line = F.regexp_replace("value", r"\r\z", "")
    lines = _read_lines_by_split(reader, get_scan_roots(spark, folder)).withColumn(
        "line", F.when(F.trim(line) != "", line)
    )
    split_window = Window.partitionBy("path", "split").orderBy(
        F.col("line").isNull(), "place"
    )
    return (
        lines.withColumn(
            "line_number", F.col("split") + F.row_number().over(split_window) - 1
        )
        .filter(F.col("line").isNotNull() | (F.col("line_number") == 0))
        .select("path", F.lit(False).alias("unreadable"), "line_number", "line")
    )


def split_file_lines(files: DataFrame) -> DataFrame:
    """Explode files into non-blank lines with `path`, `unreadable`, a zero-based `line_number` and `line`.

    A file with no such lines yields one row with a null line. Lines are repartitioned to parse large files in parallel.
    """
    non_blank = F.filter(
        F.split(F.col("content").cast("string"), r"\r?\n"),
        lambda line: F.trim(line) != "",
    )
    return (
        files.withColumn("unreadable", F.isnull("content"))
        .select(
            "path",
            "unreadable",
            F.posexplode_outer(non_blank).alias("line_number", "line"),
        )
        .repartition("path", F.floor(F.col("line_number") / CHUNK_LINES))
    )


def parse_lines(
    lines: DataFrame, table: Table, optional: Collection[str] = ()
) -> DataFrame:
    """Parse each line into the table's columns, along with its path, line number and any validation error in `fault`.

    Line 0 is the header. Only the columns in `optional` may be empty.
    """
    text_schema = ", ".join(f"{name} string" for name in [*table.columns, "malformed"])
    fields = F.from_csv(
        "line", text_schema, {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    )
    return (
        lines.withColumn("text", fields)
        .withColumns(
            {
                name: _from_text(F.col(f"text.{name}"), dtype)
                for name, dtype in table.types.items()
            }
        )
        .select(
            "path",
            "line_number",
            *table.columns,
            _line_fault(table, optional).alias("fault"),
        )
    )


def get_rejected_files(lines: DataFrame) -> DataFrame:
    """Return (path, member, reason) for each file with an invalid line, using its first error as the reason."""
    first_error = F.min(F.struct("line_number", "fault"))["fault"]
    return (
        lines.filter(F.isnotnull("fault"))
        .groupBy("path")
        .agg(F.lit("").alias("member"), first_error.alias("reason"))
    )


def get_accepted_rows(lines: DataFrame) -> DataFrame:
    """Return the data rows from files with no invalid lines."""
    valid_rows = lines.filter((F.col("line_number") > 0) & F.isnull("fault"))
    return valid_rows.join(get_rejected_files(lines), "path", "left_anti").drop(
        "path", "line_number", "fault"
    )


def _read_lines_by_split(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    """Read each line as `value`, with its file `path`, input split offset (`split`) and sort key in that split (`place`)."""
    return reader.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )


def _assemble_records(
    lines: DataFrame, split_stats: DataFrame, table: Table
) -> DataFrame:
    """Validate headers and reassemble lines into one `record` per CSV row, even across input splits.

    A line with an odd number of quotes opens or closes a multiline field, so a running count of these toggles shows
    which record, if any, a line continues. Each split only needs the total count from the preceding splits.
    """
    file_window = Window.partitionBy("path").orderBy("split")
    split_window = Window.partitionBy("path", "split").orderBy("place")
    preceding_toggles = F.sum("in_split").over(cumulative_window(file_window)) - F.col(
        "in_split"
    )
    annotated_lines = lines.join(
        split_stats.select("path", "split", preceding_toggles.alias("before")),
        ["path", "split"],
    ).withColumns(
        {
            "so_far": F.col("before")
            + F.sum("toggles").over(cumulative_window(split_window)),
            "is_header": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )
    is_single_line = (F.col("toggles") == 0) & (F.col("so_far") % 2 == 0)
    header_matches = F.translate("value", '"\r', "") == ",".join(table.columns)
    header_error = F.raise_error(F.concat(F.lit("bad header in "), "path"))
    is_data_line = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    data_lines = annotated_lines.filter(is_data_line)

    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "value")))[
        "value"
    ]
    unclosed_quote_error = F.raise_error(
        F.concat(F.lit("a quote is never closed in "), "path")
    )
    record_text = F.when(
        F.sum("toggles") == 2, F.array_join(sorted_lines, "\n")
    ).otherwise(unclosed_quote_error)
    multiline_records = (
        data_lines.filter(~is_single_line)
        .groupBy("path", F.shiftright(F.col("so_far") + 1, 1))
        .agg(record_text.alias("value"))
    )
    records = (
        data_lines.filter(is_single_line)
        .select("value")
        .union(multiline_records.select("value"))
    )
    return records.select(
        F.regexp_replace("value", r"\r\z", "").alias("record")
    ).filter(F.col("record") != "")


def _line_fault(table: Table, optional: Collection[str]) -> Column:
    """Return a line's error code followed by the raw line, or null if the line is valid."""

    def is_invalid(name: str) -> Column:
        return (
            F.isnull(name) & F.isnotnull(f"text.{name}")
            if name in optional
            else F.isnull(name)
        )

    is_malformed = F.isnotnull("text.malformed")
    header_mismatch = F.array(*(f"text.{name}" for name in table.columns)) != F.lit(
        table.columns
    )
    error_code = (
        F.when(
            F.col("line").contains('"') & ~F.col("line").rlike(_VALID_QUOTING_PATTERN),
            "bad_quotes",
        )
        .when(
            F.col("line_number") == 0,
            F.when(is_malformed | header_mismatch, "bad_header"),
        )
        .when(is_malformed, "bad_field_count")
        .otherwise(
            F.coalesce(
                *(F.when(is_invalid(name), f"bad_{name}") for name in table.columns)
            )
        )
    )
    return (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.isnull("line"), "no_header")
        .otherwise(F.concat(error_code, F.lit(": "), "line"))
    )


def _is_nested(dtype: str) -> bool:
    return dtype.startswith(("array", "map", "struct"))


def _needs_text_encoding(dtype: str) -> bool:
    return dtype in (_TIMESTAMP_TYPE, "binary") or _is_nested(dtype)


def _to_text(column: str, dtype: str) -> Column:
    if dtype == _TIMESTAMP_TYPE:
        return format_wall_clock(column)
    if dtype == "binary":
        return F.hex(column)
    return F.to_json(column, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def _from_text(text: Column, dtype: str) -> Column:
    """Parse a text field as `dtype`, returning null for malformed or non-finite values."""
    if dtype == _TIMESTAMP_TYPE:
        return parse_wall_clock(text)
    if dtype == "binary":
        return F.unhex(text)
    if _is_nested(dtype):
        return F.from_json(text, dtype)
    value = text.try_cast(dtype)
    if dtype == "double":
        value = F.when(F.abs(value) < float("inf"), value)
    return (
        F.when(text.rlike(_VALUE_PATTERNS[dtype]), value)
        if dtype in _VALUE_PATTERNS
        else value
    )
