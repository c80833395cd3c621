"""Landed zip archives: `YYYYMMDDday.zip` holds a day's snapshots and `gbbq.zip` holds corporate actions and holidays."""

import fnmatch
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.errors import BadInputError
from marketlake.functions.binary import MATCH_ALL_PATTERN, is_valid_zip, zip_members
from marketlake.functions.times import parse_strict_date
from marketlake.sources.files import file_name
from marketlake.sources.trees import list_files
from marketlake.sources.zips import CHUNK_SCHEMA, in_pieces, extract_archives

ACTION_ARCHIVE = "gbbq.zip"

_DAY_ARCHIVE_PATTERN = r"\A([0-9]{8})day\.zip\z"


def is_action_archive() -> Column:
    """Return whether `path` names a corporate action archive."""
    return file_name() == ACTION_ARCHIVE


def filter_day_archives(archives: DataFrame) -> DataFrame:
    """Keep the day archives with a valid date in their file name and add it as `archive_date`, without opening them."""
    archive_date = parse_strict_date(
        F.regexp_extract(file_name(), _DAY_ARCHIVE_PATTERN, 1)
    )
    return archives.withColumn("archive_date", archive_date).filter(
        F.isnotnull("archive_date")
    )


def unzip(
    archives: DataFrame,
    member_pattern: str = MATCH_ALL_PATTERN,
    inside: str | None = None,
) -> DataFrame:
    """Extract the files matching `member_pattern` from small archives as (path, member, content), without a shuffle.

    If `inside` is set, files are read from the nested zip of that name. A null or corrupt archive yields one row with
    an empty member name and null content.
    """
    return archives.select(
        "path", F.inline(zip_members("content", member_pattern, inside))
    )


def unpack_members(archives: DataFrame) -> DataFrame:
    """Extract every file from archives of any size, as (path, member, piece, status, size, sha256, content).

    A large file is split into chunks, and only the last carries its size and checksum. Nested zips are not listed.
    Those in action archives are extracted one level deep, with files named `<nested zip>/<file>`. A corrupt archive
    yields one row with the status "corrupt".
    """
    members = extract_archives(archives, in_pieces, CHUNK_SCHEMA)
    is_zip = F.lower("member").endswith(".zip")
    nested_zips = members.filter(is_zip & is_action_archive())
    nested_files = (
        nested_zips.select(
            "path", F.col("member").alias("outer"), F.inline(zip_members("content"))
        )
        .filter(F.isnotnull("content"))
        .withColumns({"member": F.concat_ws("/", "outer", "member"), "piece": F.lit(0)})
        .withColumns({"size": F.length("content"), "sha256": F.sha2("content", 256)})
    )
    status = F.when(F.isnull("content"), "corrupt").otherwise("ok")
    files = members.unionByName(nested_files, allowMissingColumns=True).filter(~is_zip)
    return files.select(
        "path", "member", "piece", status.alias("status"), "size", "sha256", "content"
    )


def read_zip_files(
    spark: SparkSession, archive_path: str, member_glob: str = "*"
) -> DataFrame:
    """Read a zip's files matching `member_glob` as (path, content). Raise `BadInputError` if the zip is corrupt."""

    def read_member(_: str, stream: BinaryIO) -> Iterator[dict]:
        yield {"content": stream.read()}

    members = extract_archives(
        list_files(spark, archive_path),
        read_member,
        "content binary",
        fnmatch.translate(member_glob),
    )
    if not members.filter(F.isnull("content")).isEmpty():
        raise BadInputError(f"{archive_path} is not an intact zip")
    # Archives created on Windows use backslashes as path separators.
    return members.select(
        F.concat_ws("/", "path", F.translate("member", "\\", "/")).alias("path"),
        "content",
    )


def count_daily_archives(dated_archives: DataFrame) -> DataFrame:
    """Count the total and readable day archives per archive date."""
    return (
        dated_archives.withColumn("is_intact", is_valid_zip("content"))
        .groupBy(F.col("archive_date").alias("date"))
        .agg(F.count("*").alias("archives"), F.count_if("is_intact").alias("readable"))
    )
