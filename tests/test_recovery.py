"""Check that results are persisted to shared storage and that task retries neither drop nor duplicate rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlake.operators.ranking import with_row_number
from marketlake.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    checkpoint_with_count,
    create_scratch_folder,
)
from marketlake.schemas import HOLIDAYS
from marketlake.sources.files import write_file_tree
from tests.support import assert_rows_equal

ROW_COUNT = 40


@pytest.fixture
def unreliable(spark) -> DataFrame:
    """Return a DataFrame of ids below ROW_COUNT whose tasks fail on their first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 5)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this failure is made up for the test")
            yield batch.slice(5)

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


def test_checkpoint_counts_each_row_once_after_task_retry(unreliable):
    checkpointed_df, count = checkpoint_with_count(unreliable)

    assert count == checkpointed_df.distinct().count() == ROW_COUNT


def test_row_numbers_are_sequential_after_task_retry(unreliable):
    assert_rows_equal(
        with_row_number(unreliable, ["id"], "position"),
        [(row_id, row_id + 1) for row_id in range(ROW_COUNT)],
    )


def test_table_rows_are_written_exactly_once_after_task_retry(store, unreliable):
    store.replace(HOLIDAYS, unreliable.selectExpr("date_from_unix_date(id) AS date"))

    assert_rows_equal(
        store.read(HOLIDAYS).selectExpr("unix_date(date)"),
        [(row_id,) for row_id in range(ROW_COUNT)],
    )


def test_files_are_written_exactly_once_after_task_retry(unreliable, tmp_path):
    files_df = unreliable.selectExpr(
        "string(id) AS path", "binary(string(id)) AS content"
    )

    assert write_file_tree(files_df, str(tmp_path), extend=True).count() == ROW_COUNT
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        str(n): str(n) for n in range(ROW_COUNT)
    }


def test_checkpoint_uses_reliable_storage(spark):
    assert (
        "ReliableCheckpointRDD"
        in checkpoint(spark.range(1)).rdd.toDebugString().decode()
    )


def test_scratch_folder_is_created_under_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))

    assert (
        Path(urlparse(create_scratch_folder(session, "test")).path).parent == tmp_path
    )
