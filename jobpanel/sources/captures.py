"""Read captured pages from the fetcher's landing directory and track which have been processed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import spread
from jobpanel.functions.dates import start_of_day
from jobpanel.operators.validation import require_schema
from jobpanel.schemas import CAPTURES
from jobpanel.sources.store import Store

_OFFSET_KEY_PREFIX = "captures for "


def _scan_captures(spark: SparkSession, path: str) -> DataFrame:
    captures = spark.read.parquet(path)
    require_schema(captures, CAPTURES)
    return captures.selectExpr(*CAPTURES.columns)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet files under ``path``, validate their schema and distribute the rows for parsing."""
    return spread(_scan_captures(spark, path))


def _processed_condition(last_id: int, fetched_before: str | None) -> Column:
    in_id_range = F.col("capture_id") <= last_id
    if fetched_before is None:
        return in_id_range
    return in_id_range & (
        F.col("fetched_at") < start_of_day(date.fromisoformat(fetched_before))
    )


class IncrementalCaptureSource:
    """Incremental source that delivers each capture currently under ``path`` only once per consumer.

    IDs increase in arrival order, so a consumer's progress is a short list of offsets. Each covers all captures up
    to an ID, optionally limited to those fetched before a date. Offsets are kept in the store's metadata and committed
    with the tables. They are pushed down to the scan as filters, which skip older files using file statistics.
    """

    def __init__(self, store: Store, path: str):
        self._store = store
        self._captures = _scan_captures(store.spark, path)
        offset_ids = [
            offset[0]
            for key, offsets in store.finished.items()
            if key.startswith(_OFFSET_KEY_PREFIX)
            for offset in offsets
        ]
        new_captures = (
            self._captures.filter(F.col("capture_id") > max(offset_ids))
            if offset_ids
            else self._captures
        )
        (max_new_id,) = new_captures.agg(F.max("capture_id")).first()
        self._last_id = (
            max(offset_ids, default=None) if max_new_id is None else max_new_id
        )

    def _marks(self, consumer: str) -> list[list]:
        return self._store.finished.get(_OFFSET_KEY_PREFIX + consumer, [])

    def handled(self, consumer: str) -> Column:
        """Return a predicate matching captures already delivered to ``consumer``."""
        condition = F.lit(False)
        for offset in self._marks(consumer):
            condition |= _processed_condition(*offset)
        return condition

    def take(self, consumer: str, fetched_before: date | None = None) -> DataFrame:
        """Return unprocessed captures for ``consumer`` and stage its new offset for the store's next commit."""
        if self._last_id is None:
            return self._captures
        new_offset = [self._last_id, fetched_before and fetched_before.isoformat()]
        new_captures = self._captures.filter(
            _processed_condition(*new_offset) & ~self.handled(consumer)
        )
        retained_offsets = [
            offset
            for offset in self._marks(consumer)
            if fetched_before or offset[0] > self._last_id
        ]
        self._store.finished[_OFFSET_KEY_PREFIX + consumer] = [
            *retained_offsets,
            new_offset,
        ]
        return new_captures
