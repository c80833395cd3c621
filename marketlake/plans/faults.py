"""Input error reporting. Each job records skipped input in the store's `faults` table instead of dropping it silently."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.errors import BadInputError
from marketlake.runtime import alongside
from marketlake.schemas import FAULTS
from marketlake.store import Store

log = logging.getLogger(__name__)


@contextmanager
def reporting_faults(
    store: Store, job: str, faults: DataFrame, strict: bool = False
) -> Iterator[None]:
    """Record deduplicated (path, member, reason) rows concurrently while the `with` block loads the valid input.

    In strict mode, any fault raises `BadInputError` before the block runs.
    """

    def record_faults() -> None:
        if store.append(FAULTS, faults.withColumn("job", F.lit(job))):
            log.warning("%s met damaged input; see the table %s", job, FAULTS.name)

    if strict and (first_fault := faults.first()):
        record_faults()
        raise BadInputError(
            f"{job} refuses damaged input, such as {first_fault.path} ({first_fault.reason})"
        )
    with alongside(store.spark, record_faults):
        yield
