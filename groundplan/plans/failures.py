"""Error reporting for inputs that a job could not process."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from groundplan.sinks.versions import VersionedTable

logger = logging.getLogger(__name__)


class FailedInputsError(RuntimeError):
    """Raised in strict mode when a job cannot process some of its inputs."""


def report_failures(
    failures: DataFrame,
    folder: str,
    what: str,
    strict: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Write the failed inputs to a table, log their count and return them. If ``strict``, raise on any failure.

    The rows overwrite the failures of earlier runs, or are upserted if ``keys`` is given.
    """
    observation = Observation()
    table = VersionedTable(failures.sparkSession, folder, failures.schema, keys)
    failures = failures.observe(observation, count("*").alias("n"))
    written = table.upsert(failures) if keys else table.replace(failures)
    if n_failed := observation.get["n"]:
        message = f"{n_failed} {what}; they are listed in {folder}"
        if strict:
            raise FailedInputsError(message)
        logger.warning(message)
    return written
