"""Landing zone of Parquet tables, each stored as a file or directory named `<table>.parquet`.

A table with one row per file, such as `archives`, may instead be a `<table>` directory containing the raw files.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import BadInputError
from marketlake.folders import Folder
from marketlake.schemas import ACTION_CIPHER, Table
from marketlake.sources.files import file_name
from marketlake.sources.trees import (
    UNLIMITED_FILE_AGE,
    MAX_BATCH_BYTES,
    is_file_listing,
    list_files,
    stream_files,
)


@dataclass(frozen=True)
class Landing:
    """Batch and streaming reader for the tables in a landing directory."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Tables stored as raw files also include `listed_size`."""
        if self._is_file_tree(table):
            return _conform_to_schema(
                list_files(self.spark, f"{self.folder}/{table.name}"), table
            )
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def stream(self, table: Table, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Streaming version of `read`. A backlog of Parquet files is processed in micro-batches of about `batch_bytes`."""
        if self._is_file_tree(table):
            return _conform_to_schema(
                stream_files(self.spark, f"{self.folder}/{table.name}"), table
            )
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        # The streaming file source requires a directory unless the path is a glob pattern.
        return reader.schema(table.schema).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )

    def latest_date(self, table: Table) -> date | None:
        """Return the date of the table's latest row, or None if the table is empty."""
        return self.read(table).agg(F.to_date(F.max(table.time))).first()[0]

    def cipher_table(self) -> bytes:
        """Return the cipher table used to decrypt corporate-action files."""
        row = self.read(ACTION_CIPHER).filter(F.col("name") == "actions").first()
        if row is None:
            raise BadInputError(f"{ACTION_CIPHER.name} has no row named 'actions'")
        return bytes(row.content)

    def _is_file_tree(self, table: Table) -> bool:
        if "content" not in table.columns:
            return False
        folder = Folder(self.spark, self.folder)
        return folder.exists(table.name) and not folder.exists(f"{table.name}.parquet")


def _conform_to_schema(files: DataFrame, table: Table) -> DataFrame:
    column_types = table.types | (
        {"listed_size": "bigint"} if is_file_listing(files) else {}
    )
    return files.withColumn("name", file_name()).select(
        [F.col(name).cast(dtype) for name, dtype in column_types.items()]
    )
