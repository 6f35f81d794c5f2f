"""Snapshot ingestion: overwrite the target with the current contents of the source table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from typing import NamedTuple

from shopquay.ingest.targets import Target
from shopquay.quality.checks import Suite
from shopquay.quality.validation import QualityError, ValidationResult, enforce_suite
from shopquay.sources.keyed import Source
from shopquay.sources.staging import staged_replacement

logger = logging.getLogger(__name__)


class ValidatedSnapshot(NamedTuple):
    """A source, its target Parquet directory, and the checks it must pass before publishing."""

    source: Source
    path: str
    suite: Suite


def ingest_snapshot(source: Source, target: Target) -> int:
    """Overwrite ``target`` with all rows of ``source`` and return the row count.

    An empty source produces an empty dataset with the same schema. The job is stateless, so it can
    be rerun after an interruption.
    """
    rows_written = target.replace(source.read())
    logger.info("Snapshot of %d rows landed in %s", rows_written, target)
    return rows_written


def ingest_validated_snapshot(
    source: Source, path: str, suite: Suite
) -> ValidationResult:
    """Overwrite the directory at ``path`` only if the extract passes ``suite``.

    The source is read once into a staging directory, which is validated and then renamed into
    place, so exactly the validated rows are published even if the source changes concurrently.
    On failure, ``path`` is left unchanged and a :class:`QualityError` lists the failed checks.
    """
    with staged_replacement(source.read(), path) as staged_df:
        return enforce_suite(staged_df, suite)


def ingest_validated_snapshots(
    snapshots: Iterable[ValidatedSnapshot],
) -> list[ValidationResult]:
    """Ingest every snapshot, continuing after failures, and return validation results in order.

    Failed checks are reported in the results. Other errors are raised together after all have run.
    """
    results, errors = [], []
    for snapshot in snapshots:
        try:
            results.append(ingest_validated_snapshot(*snapshot))
        except QualityError as quality_error:
            logger.warning("%s was not replaced: %s", snapshot.path, quality_error)
            results.append(quality_error.verdict)
        except Exception as error:
            error.add_note(f"while landing {snapshot.path}")
            errors.append(error)
    if errors:
        raise ExceptionGroup("Some snapshots could not be extracted", errors)
    return results
