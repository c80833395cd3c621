"""Tests that large bar, zip and CSV files are split across tasks without shuffling their raw content."""

import re
import zipfile
from hashlib import sha256
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import functions as F

from marketlake.errors import BadInputError
from marketlake.plans.daily_bars import initial_load
from marketlake.schemas import ARCHIVES, BAR_FILES, DAILY_BARS, Table
from marketlake.sources import zips
from marketlake.sources.archives import unpack_members, read_zip_files
from marketlake.sources.bar_files import (
    audit_bar_files,
    extend_day_files,
    read_daily_bars,
)
from marketlake.sources.csv_files import read_csv, write_csv
from marketlake.sources.files import CHUNK_RECORDS, read_file_chunks
from marketlake.sources.trees import is_file_listing, list_files
from tests import vendor
from tests.support import (
    assert_rows_equal,
    make_bar,
    make_dataframe,
    get_physical_plan,
    time,
    to_tuples,
    write_tree,
)

NOTES_TABLE = Table("notes", "n bigint, note string, x double, last string")


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def get_shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    return session


def test_arrow_and_spark_readers_list_same_files(spark, tmp_path, mounted):
    names = ["top.day", "a b/é%20.day", "_old/.x/c/d/e/deep.day", "_[odd],1/sh1.day"]
    write_tree(
        tmp_path,
        {
            name: name.encode()
            for name in [*names, "other.01", "a b/.draft.day", "_SUCCESS.day"]
        },
    )

    arrow_files, spark_files = (
        list_files(spark, root, names="*.day") for root in (str(tmp_path), mounted)
    )

    assert is_file_listing(arrow_files) and not is_file_listing(spark_files)
    assert_rows_equal(
        arrow_files.select("path", "content"),
        [(f"file:{tmp_path}/{name}", name.encode()) for name in names],
    )
    assert_rows_equal(spark_files.select("content"), arrow_files.select("content"))


def test_large_bar_file_is_decoded_in_parallel_without_shuffling_content(
    spark, tmp_path
):
    record_count = 6 * CHUNK_RECORDS + 5
    content = b"".join(
        vendor.day_record(20250102, volume=i) for i in range(record_count)
    )
    files = list_files(
        spark,
        write_tree(
            tmp_path, {"sh600000.day": content, "sh1.day": b"", "sh2.day": b"cut"}
        ),
    )

    bars = read_daily_bars(files)

    assert sorted(bars.select("volume").toArrow()[0].to_pylist()) == list(
        range(record_count)
    )
    assert count_nonempty_partitions(
        bars
    ) > 1 and "content" not in get_shuffled_columns(bars)
    assert_rows_equal(
        audit_bar_files(files).select("status", "records"),
        [("ok", record_count), ("empty", 0), ("bad_length", 0)],
    )


def test_file_exceeding_row_size_limit_is_read_in_chunks(spark, tmp_path):
    last_record = vendor.day_record(20250102)
    with open(tmp_path / "sh600000.day", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        sparse_file.write(last_record)

    chunks = read_file_chunks(list_files(spark, str(tmp_path)), 1 << 20)

    assert to_tuples(
        chunks.filter(F.col("chunk") >= 5 << 10).select("chunk", "content")
    ) == [(5 << 10, last_record)]


@pytest.mark.parametrize("as_tree", [False, True])
def test_extend_day_files_shuffles_only_new_bars(spark, tmp_path, as_tree):
    existing = {"sh/lday/sh600000.day": vendor.day_record(20250102) * 1000}
    files = (
        list_files(spark, write_tree(tmp_path, existing))
        if as_tree
        else make_dataframe(spark, BAR_FILES, existing.items())
    )
    bars = make_dataframe(
        spark, DAILY_BARS, [make_bar("sh600000", f"2025-01-0{n}", 10.0) for n in (2, 3)]
    )

    extended = extend_day_files(files, bars)

    assert "symbol" in get_shuffled_columns(
        extended
    ) and "content" not in get_shuffled_columns(extended)
    assert to_tuples(extended.select("content")) == [
        (content + vendor.day_record(20250103),) for content in existing.values()
    ]


@pytest.mark.parametrize("as_tree", [False, True])
def test_members_decompress_in_parallel_and_bad_checksum_rejects_archive(
    spark, tmp_path, monkeypatch, as_tree
):
    monkeypatch.setattr(zips, "RUN_BYTES", 3000)
    monkeypatch.setattr(zips, "PIECE_BYTES", 1000)
    members = {
        f"a/{size}": Random(size).randbytes(size) for size in range(0, 3001, 250)
    }
    stored_zip = vendor.make_zip(members, zipfile.ZIP_STORED)
    valid = {
        "deflated.zip": vendor.make_zip(members | {"folder/": b""}),
        "stored.zip": b"a preamble" + stored_zip,
    }
    # The corrupt archives are synthetic test data.
    corrupt = {
        "flipped.zip": stored_zip.replace(members["a/2000"][-9:], bytes(9)),
        "cut.zip": stored_zip[:-99],
        "x.zip": b"PK",
    }
    rows = [
        (name, time("2025-01-02"), content)
        for name, content in (valid | corrupt).items()
    ]
    archives = (
        list_files(spark, write_tree(tmp_path, valid | corrupt))
        if as_tree
        else make_dataframe(spark, ARCHIVES, rows)
    )

    unpacked = unpack_members(archives).withColumn(
        "path", F.substring_index("path", "/", -1)
    )

    expected = [(name, "", None, "corrupt", None, None, None) for name in corrupt]
    for member, data in members.items():
        for chunk_index, start in enumerate(range(0, max(len(data), 1), 1000)):
            size_and_digest = (
                (len(data), sha256(data).hexdigest())
                if start + 1000 >= len(data)
                else (None, None)
            )
            expected += [
                (
                    name,
                    member,
                    chunk_index,
                    "ok",
                    *size_and_digest,
                    data[start : start + 1000],
                )
                for name in valid
            ]
    assert_rows_equal(unpacked, expected)
    splits = (
        zips.plan_splits(archives)
        .filter(F.col("path").endswith("deflated.zip"))
        .collect()
    )
    assert len(splits) > 5 and all(
        (split.packed is None) == as_tree for split in splits
    )


def test_storage_read_error_fails_job_instead_of_marking_archive_corrupt(
    spark, tmp_path
):
    archives = list_files(
        spark, write_tree(tmp_path, {"a.zip": vendor.make_zip({"a": b"1"})})
    )
    (tmp_path / "a.zip").unlink()

    with pytest.raises(PythonException, match="cannot read"):
        unpack_members(archives)


def test_initial_load_reads_history_from_single_zip(spark, store, tmp_path):
    history = vendor.make_zip(
        {"sh\\lday\\sh600000.day": vendor.day_record(20250102), "readme.txt": b"text"}
    )
    write_tree(tmp_path, {"history.zip": history, "cut.zip": history[:-30]})

    initial_load(store, str(tmp_path / "history.zip"))

    assert to_tuples(store.read(DAILY_BARS)) == [
        make_bar("sh600000", "2025-01-02", 10.0)
    ]
    with pytest.raises(BadInputError, match="not an intact zip"):
        read_zip_files(spark, str(tmp_path / "cut.zip"))


@pytest.mark.parametrize(
    "pieces",
    [
        ['"', ",", "名", " ", "#", "\\"],
        ['"', ",", "a", "\n", "\r\n", "\r"],
        ["\r", "a"],
    ],
)
def test_large_csv_backup_is_restored_in_parallel_without_data_loss(
    small_splits, tmp_path, pieces
):
    rng = Random(len(pieces))

    def generate_text() -> str | None:
        length = rng.choice([None, 0, 1, 2, 5, 9])
        return None if length is None else "".join(rng.choices(pieces, k=length))

    embedded_csv = "".join(f"{n},a,1.0,b{pieces[-1]}{pieces[-2]}" for n in range(500))
    rows = [
        (
            n,
            embedded_csv if n == 200 else generate_text(),
            rng.random(),
            generate_text(),
        )
        for n in range(400)
    ]
    write_csv(
        make_dataframe(small_splits, NOTES_TABLE, rows).coalesce(1),
        str(tmp_path / "backup"),
    )

    restored = read_csv(small_splits, str(tmp_path / "backup"), NOTES_TABLE)

    small_splits.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        len(list(tmp_path.rglob("*.csv"))) == 1
        and count_nonempty_partitions(restored) > 2
    )
    assert sorted(to_tuples(restored)) == rows


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ('n,note,x,last\n1,"never closed,1.0,b\n2,a,1.0,b\n', "never closed"),
        ('n,remark,x,last\n1,"two\nlines",1.0,b\n', "bad header"),
        ('n,note,x,last\n1,"two\nlines",1.0\n', "MALFORMED"),
    ],
)
def test_read_csv_raises_on_malformed_multiline_backup(spark, tmp_path, text, error):
    # The malformed files are synthetic test data.
    with pytest.raises((PySparkException, Py4JJavaError), match=error):
        read_csv(
            spark, write_tree(tmp_path, {"part.csv": text.encode()}), NOTES_TABLE
        ).collect()
