"""Versioned storage for outputs that are fully replaced on each write: reports, work lists and exports.

Spark's overwrite mode deletes the old output before writing the new one, so an interrupted job loses both.
Instead, each write creates a numbered version (an *edition*), and readers use the latest committed one::

    sector_summary/000002/_finished.json
    sector_summary/000002/csv/part-*.csv
    sector_summary/000002/parquet/part-*.parquet
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobpanel.execution import run_concurrently, write_and_read
from jobpanel.sources.csv_files import read_csv, write_csv
from jobpanel.sources.folders import Folder

_BEGUN = "_begun.json"
_FINISHED = "_finished.json"


class VersionedOutput:
    """Reads and writes the versions of a single output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def _numbers(self) -> list[str]:
        return sorted(
            (name for name in self._folder.names() if name.isdecimal()), key=int
        )

    def _is_finished(self, version: str) -> bool:
        return f"{version}/{_FINISHED}" in self._folder

    def editions(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for version in reversed(self._numbers()):
            if self._is_finished(version):
                yield f"{self._folder.path}/{version}"

    def exists(self) -> bool:
        return any(self.editions())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version_path in self.editions():
            return version_path
        raise FileNotFoundError(f"{self._folder.path} has no finished edition.")

    def note(self, version_path: str) -> dict:
        """Return a version's commit metadata."""
        return Folder(self.spark, version_path).read_record(_FINISHED)

    def _next_number(self) -> str:
        return f"{max(map(int, self._numbers()), default=0) + 1:06d}"

    @contextmanager
    def new_edition(self, metadata: dict | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        version_dir = self._folder / self._next_number()
        yield version_dir.path
        version_dir.create_record(_FINISHED, metadata or {})

    @contextmanager
    def resumable_edition(self, resume: bool) -> Iterator[str]:
        """Like ``new_edition``, but if ``resume`` is set, reuse the most recently started version, if any.

        A new version gets its start marker immediately, so a resumed run never picks an older one by mistake.
        """
        versions = self._numbers()
        version_dir = self._folder / (
            versions[-1] if resume and versions else self._next_number()
        )
        if _BEGUN not in version_dir:
            version_dir.create_record(_BEGUN, {})
        yield version_dir.path
        if _FINISHED not in version_dir:
            version_dir.create_record(_FINISHED, {})

    def write_table(self, df: DataFrame, csv: bool = False) -> DataFrame:
        """Publish ``df`` as Parquet, and also as CSV if ``csv`` is set. Return the data read back from Parquet.

        The CSV is written from the Parquet files, so ``df`` is computed only once.
        """
        with self.new_edition() as version_path:
            written_df = write_and_read(df, f"{version_path}/parquet")
            if csv:
                write_csv(written_df, f"{version_path}/csv")
        return written_df

    def write_csv(self, df: DataFrame) -> None:
        """Publish ``df`` as CSV only."""
        with self.new_edition() as version_path:
            write_csv(df, f"{version_path}/csv")

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest()}/parquet")

    def read_csv(self, schema: StructType) -> DataFrame:
        return read_csv(self.spark, f"{self.latest()}/csv", schema)


def publish_tables(
    spark: SparkSession, folder: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish ``results`` concurrently, each to ``<folder>/<name>``. Return the DataFrames read back, by name."""
    write_tasks = [
        partial(VersionedOutput(spark, f"{folder}/{name}").write_table, df)
        for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, write_tasks)))
