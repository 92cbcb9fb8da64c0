"""Shuffle one entry per word of a corpus with minimal serialization overhead.

Stored as Spark rows, a few 64-bit integers take several times their size on disk and are processed row by row.
Instead, each task buckets its entries by key and emits one row of packed arrays per bucket. The bucket count scales
with the data, so a bucket always fits in a task as long as hot keys are pre-aggregated on the map side.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import get_shuffle_partitions
from jobpanel.llm.arrays import to_binary_array, flatten_to_bytes, find_run_starts
from jobpanel.llm.frames import total

# About two million words.
TEXT_BYTES_PER_BUCKET = 12 << 20


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the number of buckets needed to shuffle one entry per word of ``text``."""
    required_buckets = ceil(total(docs, F.octet_length("text")) / TEXT_BYTES_PER_BUCKET)
    return max(required_buckets, get_shuffle_partitions(docs.sparkSession))


@dataclass(frozen=True)
class Exchange:
    """A bucketed shuffle of entries that hold one 64-bit integer for each of ``columns``."""

    columns: tuple[str, ...]
    buckets: int

    @property
    def schema(self) -> str:
        return ", ".join(["bucket INT", *(f"{name} BINARY" for name in self.columns)])

    def pack(self, hashes: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Bucket entries by ``hashes`` and pack each bucket into one row, preserving order to help compression."""
        bucket_ids = ((hashes.view(np.uint64) >> 24) % self.buckets).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        offsets = np.append(starts, len(order))
        packed = [
            to_binary_array(column[order].view(np.int64), offsets) for column in columns
        ]
        return pa.record_batch(
            [bucket_ids[order[starts]].astype(np.int32), *packed],
            ["bucket", *self.columns],
        )

    def reduce(
        self, packed_df: DataFrame, reducer: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle the packed rows and call ``reducer`` once per bucket, passing one array per column."""

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            arrays = (
                np.concatenate(
                    [flatten_to_bytes(chunk)[0] for chunk in bucket[name].chunks]
                ).view(np.int64)
                for name in self.columns
            )
            return pa.table(reducer(*arrays))

        return (
            packed_df.repartitionById(self.buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )
