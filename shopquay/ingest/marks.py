"""Store a dataset's high watermark (the largest key loaded) in a text file.

Only the first line is parsed, ignoring surrounding spaces and tabs. A missing or blank file means
there is no watermark. Any other value that is not a signed 64-bit integer is an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopquay.sources.storage import StoragePath

# Watermark location used by the legacy ingestion job, relative to the dataset directory.
LEGACY_WATERMARK_PATH = "_metadata/last_ingested_id.txt"

_FIRST_LINE_PATTERN = r"\A[^\r\n]*"
_PADDING_CHARS = " \t"
_INTEGER_PATTERN = "[+-]?[0-9]+"


def parse_watermark(text: str | None) -> int | None:
    """Parse the watermark from ``text``, returning ``None`` if it is missing or blank."""
    line = re.match(_FIRST_LINE_PATTERN, text or "").group().strip(_PADDING_CHARS)
    if not line:
        return None
    if not re.fullmatch(_INTEGER_PATTERN, line) or not -(2**63) <= int(line) < 2**63:
        raise ValueError(f"The mark {line!r} is not a 64-bit integer")
    return int(line)


def parse_watermark_column(text: Column | str) -> tuple[Column, Column]:
    """Column version of :func:`parse_watermark`: return a nullable watermark and an error flag."""
    line = F.btrim(
        F.regexp_extract(F.coalesce(text, F.lit("")), _FIRST_LINE_PATTERN, 0),
        F.lit(_PADDING_CHARS),
    )
    watermark = F.when(line.rlike(rf"\A{_INTEGER_PATTERN}\z"), line.try_cast("long"))
    return watermark, (line != "") & watermark.isNull()


class MarkFile:
    """A persisted watermark, with a sidecar file tracking the last commit and any run in progress.

    Until a watermark is first stored, reads use the file at ``fallback_path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, fallback_path: str | None = None
    ) -> None:
        self._mark = StoragePath(spark, path)
        self._progress = StoragePath(spark, f"{path}.goal")
        self._inherited = (
            StoragePath(spark, fallback_path) if fallback_path else self._mark
        )

    @classmethod
    def beside(cls, spark: SparkSession, dataset_path: str) -> MarkFile:
        """Use the default location: outside the dataset, isolated from its readers and overwrites.

        A dataset that contains a ``LEGACY_WATERMARK_PATH`` file resumes from that watermark.
        """
        dataset_dir = dataset_path.rstrip("/")
        return cls(
            spark,
            f"{dataset_dir}_state/mark.txt",
            f"{dataset_dir}/{LEGACY_WATERMARK_PATH}",
        )

    def __str__(self) -> str:
        return str(self._mark)

    def read(self) -> int | None:
        """Return the stored watermark, or ``None`` if there is none."""
        file = self._mark if self._mark.exists() else self._inherited
        try:
            return parse_watermark(file.read_text())
        except ValueError as error:
            raise ValueError(f"{error} (in {file})") from None

    def announce(self, next_watermark: int) -> None:
        """Record the intent to load keys up to ``next_watermark``, before any row is written."""
        self._progress.write_text(f"{self._last_end()}\nheading for {next_watermark}\n")

    def commit(self, watermark: int) -> None:
        """Store ``watermark`` once its rows are written. If interrupted, the old one stays readable."""
        self._mark.write_text(f"{watermark}\n")
        self._progress.write_text(f"{watermark}\n")

    def may_lag(self, watermark: int) -> bool:
        """Return whether ``watermark`` may be stale: the last run is not known to have ended there."""
        return (self._progress.read_text() or "").strip() != str(watermark)

    def was_committed(self) -> bool:
        """Return whether a run has ever committed this watermark, rather than an external writer."""
        return bool(self._last_end())

    def _last_end(self) -> str:
        return (self._progress.read_text() or "").partition("\n")[0]
