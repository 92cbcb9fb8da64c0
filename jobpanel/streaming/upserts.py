"""A merge-on-read output table that supports upserts without a full rewrite for each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.operators.profiles import union_reports
from jobpanel.operators.ranking import first_per_key
from jobpanel.sources.outputs import VersionedOutput


class UpsertTable:
    """A table stored as ``VersionedOutput`` versions that hold deltas. Reads return the latest row for each key.

    After ``max_layers`` versions, the next upsert compacts them into a full snapshot, which bounds the read cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_layers: int = 16
    ):
        self._output = VersionedOutput(spark, path)
        self._key = key
        self._max_layers = max_layers

    def _layers(self) -> list[str]:
        """Return the paths of the latest full snapshot and all later deltas, newest first."""
        layer_paths = []
        for version_path in self._output.editions():
            layer_paths.append(f"{version_path}/parquet")
            if self._output.note(version_path)["whole"]:
                break
        return layer_paths

    def _merged(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(layer_dfs) == 1:
            return layer_dfs[0]
        combined_df = union_reports(
            [df.withColumn("_age", F.lit(age)) for age, df in enumerate(layer_dfs)]
        )
        return first_per_key(combined_df, self._key, ["_age"]).drop("_age")

    def exists(self) -> bool:
        return self._output.exists()

    def read(self) -> DataFrame:
        return self._merged(
            [self._output.spark.read.parquet(path) for path in self._layers()]
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key. The operation is idempotent."""
        layer_paths = self._layers()
        should_compact = len(layer_paths) >= self._max_layers
        output_df = (
            self._merged(
                [updates_df, *map(updates_df.sparkSession.read.parquet, layer_paths)]
            )
            if should_compact
            else updates_df
        )
        with self._output.new_edition(
            {"whole": should_compact or not layer_paths}
        ) as version_path:
            output_df.write.parquet(f"{version_path}/parquet")
