"""Transactional store for the Parquet tables that the daily jobs maintain.

Parquet supports neither deletes nor transactions, and a daily run updates up to four tables that must stay
consistent. Rows are therefore always written to new directories, and a numbered commit manifest lists the
directories that make up each table::

    store/_commits/00000007.json
    store/classified_snapshots/batch=<id>/downloaddate=2018-01-01/part-*.parquet

Writing the next manifest commits all of a run's changes atomically. A table that is not in the manifest is read
from ``<name>.parquet``, so a plain directory of Parquet tables is already a valid store. For a table partitioned
by cohort, the manifest lists the cohort partitions of each batch, so that they can be dropped individually.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from copy import copy
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import repartition_for_write, create_small_dataframe
from jobpanel.operators.validation import require_schema, require_types
from jobpanel.schemas import Table
from jobpanel.sources.folders import Folder

# Matches the path suffix of a batch directory, or of a cohort partition within one.
_BATCH_NAME_PATTERN = r"/(batch=[^/]+(?:/[^/]+=[^/]+)?)"


def _is_plain_parquet(folder: str) -> bool:
    return folder.endswith(".parquet")


def _get_partition_path(folder: str) -> str:
    """Return the partition path relative to the table directory, or an empty string for a plain Parquet table."""
    return (
        ""
        if _is_plain_parquet(folder)
        else re.search(f"{_BATCH_NAME_PATTERN}$", folder)[1]
    )


def group_folders_for_scan(folders: list[str]) -> list[tuple[str | None, list[str]]]:
    """Group directories by base path and partition depth, one group per file scan. Plain tables have base path None."""
    groups = defaultdict(list)
    for folder in folders:
        partition_path = _get_partition_path(folder)
        groups[
            folder.removesuffix(f"/{partition_path}") if partition_path else None,
            "/" in partition_path,
        ].append(folder)
    return [(base_path, paths) for (base_path, _), paths in groups.items()]


class Store:
    """The tables under ``root`` as of the latest commit, plus the changes made through this instance.

    Changes become visible to other readers on ``commit``. A store supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._commits = Folder(spark, f"{root}/_commits")
        self.root = self._commits.path.removesuffix("/_commits")
        manifest_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        manifest = (
            self._commits.read_record(manifest_files[-1]) if manifest_files else {}
        )
        self._version: int = manifest.get("version", 0)
        self._plain_tables = self._absolute(manifest.get("plain_tables", "."))
        self._folders = {
            name: list(map(self._absolute, paths))
            for name, paths in manifest.get("folders", {}).items()
        }
        self._types: dict[str, dict[str, str]] = manifest.get("types", {})
        self.finished: dict[str, Any] = manifest.get("finished", {})
        self._scans: dict[tuple, DataFrame] = {}
        self._written: set[str] = set()

    def folders(self, table: Table) -> list[str]:
        """Return the table's active data directories. Any other directories of the table are unreferenced."""
        return self._folders.get(
            table.name, [f"{self._plain_tables}/{table.name}.parquet"]
        )

    def has(self, table: Table) -> bool:
        plain_tables_dir = Folder(self.spark, self._plain_tables)
        return (
            table.name in self._folders or f"{table.name}.parquet" in plain_tables_dir
        )

    def folders_by_name(self, table: Table) -> dict[str, str]:
        """Return the table's directories in order, keyed by partition path, which is stable if the store is moved."""
        return {_get_partition_path(folder): folder for folder in self.folders(table)}

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.read_folders(table, self.folders(table))

    def read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read only the given directories of the table."""
        scans = [
            self._file_scan(table, base_path, paths)
            for base_path, paths in group_folders_for_scan(folders)
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_small_dataframe(self.spark, [], table.schema)
        )

    def read_days(self, table: Table, dates: Collection[date]) -> DataFrame:
        """Read the rows for ``dates``. Date partitions, if any, are pruned before their files are listed."""
        iso_dates = {day.isoformat() for day in dates}
        folders = self._folders_of_days(table, lambda iso_date: iso_date in iso_dates)
        return self.read_folders(table, folders).filter(
            F.col(table.date_column).isin(list(dates))
        )

    def read_from_day(self, table: Table, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``, pruning partitions as in ``read_days``."""
        folders = self._folders_of_days(
            table, lambda iso_date: iso_date >= start_date.isoformat()
        )
        return self.read_folders(table, folders).filter(
            F.col(table.date_column) >= start_date
        )

    def read_with_folder(self, table: Table) -> DataFrame:
        """Read the table with an extra ``folder`` column holding each row's partition path."""
        partition_path = F.regexp_extract(
            "_metadata.file_path", f"{_BATCH_NAME_PATTERN}/[^/]+$", 1
        )
        empty_path = F.lit("")
        scans = [
            self._file_scan(table, base_path, paths).withColumn(
                "folder", partition_path if base_path else empty_path
            )
            for base_path, paths in group_folders_for_scan(self.folders(table))
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else self.read(table).withColumn("folder", empty_path)
        )

    def read_added(self, table: Table, since: "Store") -> DataFrame:
        """Read the rows written since an earlier ``snapshot``, or since a ``clone`` was created."""
        previous_folders = set(since.folders(table))
        return self.read_folders(
            table,
            [
                folder
                for folder in self.folders(table)
                if folder not in previous_folders
            ],
        )

    def check(self, *tables: Table) -> None:
        """Validate that each table's files match its declared schema, raising an error on a mismatch.

        Reading with a declared schema would silently fill a missing column with nulls. Directories written by
        the store are validated against the types in the manifest, without opening their files.
        """
        for table in tables:
            if table.name in self._types:
                require_types(self._types[table.name], table)
            for folder in filter(_is_plain_parquet, self.folders(table)):
                require_schema(self.spark.read.parquet(folder), table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table without rewriting existing data."""
        self._folders[table.name] = [*self.folders(table), *self._write(table, df)]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._folders[table.name] = self._write(table, df)

    def drop_folders(self, table: Table, folders: Collection[str]) -> None:
        """Drop directories from the table. This is metadata-only: no files are read or deleted."""
        dropped_folders = set(folders)
        self._folders[table.name] = [
            folder for folder in self.folders(table) if folder not in dropped_folders
        ]

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self._folders[table.name] = []

    def ensure(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.clear(table)

    def commit(self) -> None:
        """Atomically commit all pending changes, along with the completion markers in ``finished``."""
        manifest = {
            "version": self._version + 1,
            "plain_tables": self._relative(self._plain_tables),
            "folders": {
                name: list(map(self._relative, paths))
                for name, paths in self._folders.items()
            },
            "types": self._types,
            "finished": self.finished,
        }
        self._commits.create_record(f"{manifest['version']:08d}.json", manifest)
        self._version += 1

    def table_names(self) -> list[str]:
        """Return the names of the tables that have at least one batch directory."""
        root = Folder(self.spark, self.root)
        return [name for name in root.names() if self._batches(name)]

    def read_all_batches(self, table: Table) -> DataFrame:
        """Read all of the table's batches under the store root, including unreferenced ones."""
        batch_paths = self._batches(table.name)
        return self.read_folders(
            table,
            [
                path
                for batch_path in batch_paths
                for path in self._cohorts(table, batch_path) or [batch_path]
            ],
        )

    def unused_folders(self, table_name: str) -> list[Folder]:
        """Return the table's directories under the store root that are superseded or were never committed."""
        return self._unused(
            self._batches(table_name), set(self._folders.get(table_name, []))
        )

    def discard_own_unused(self, table: Table) -> int:
        """Delete the unreferenced directories written by this instance. Return the number of bytes freed."""
        written_batches = [
            batch_path
            for batch_path in self._batches(table.name)
            if batch_path in self._written
        ]
        freed_bytes = 0
        for folder in self._unused(
            written_batches,
            {*self.folders(table), *Store(self.spark, self.root).folders(table)},
        ):
            freed_bytes += folder.n_bytes()
            folder.remove()
        return freed_bytes

    def snapshot(self) -> "Store":
        """Return a point-in-time view of the tables that is unaffected by later changes."""
        snapshot = copy(self)
        snapshot._take_state(self)
        return snapshot

    def clone(self, root: str) -> "Store":
        """Create a shallow clone under ``root``. Data files are immutable, so they are safe to share."""
        clone = Store(self.spark, root)
        clone._take_state(self)
        clone.commit()
        return clone

    def _batches(self, table_name: str) -> list[str]:
        names = Folder(self.spark, f"{self.root}/{table_name}").names()
        return [
            f"{self.root}/{table_name}/{name}"
            for name in names
            if name.startswith("batch=")
        ]

    def _partitions(self, batch_path: str) -> list[str]:
        return [
            f"{batch_path}/{name}"
            for name in Folder(self.spark, batch_path).names()
            if "=" in name
        ]

    def _cohorts(self, table: Table, batch_path: str) -> list[str]:
        return self._partitions(batch_path) if table.cohort_column else []

    def _folders_of_days(
        self, table: Table, date_filter: Callable[[str], bool]
    ) -> list[str]:
        """Return the partitions whose ISO date passes ``date_filter``, plus any directories not partitioned by date."""
        selected_paths = []
        for folder in self.folders(table):
            partitions = (
                self._partitions(folder)
                if table.day_folders and not _is_plain_parquet(folder)
                else []
            )
            selected_paths += (
                [path for path in partitions if date_filter(path.rpartition("=")[2])]
                if partitions
                else [folder]
            )
        return selected_paths

    def _unused(self, batch_paths: list[str], active_paths: set[str]) -> list[Folder]:
        """Return the fully unreferenced batches, plus the unreferenced cohort partitions of the other batches."""
        active_parents, candidate_paths = {
            path.rpartition("/")[0] for path in active_paths
        }, []
        for batch_path in batch_paths:
            candidate_paths += (
                self._partitions(batch_path)
                if batch_path in active_parents
                else [batch_path]
            )
        return [
            Folder(self.spark, path)
            for path in candidate_paths
            if path not in active_paths
        ]

    def _relative(self, path: str) -> str:
        """Make paths under the store root relative, so the manifest stays valid if the store is moved or backed up."""
        return (
            "." + path.removeprefix(self.root)
            if f"{path}/".startswith(f"{self.root}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.root + path.removeprefix(".") if path.startswith(".") else path

    def _take_state(self, other: "Store") -> None:
        self._plain_tables = other._plain_tables
        self._folders, self._types, self.finished = (
            dict(other._folders),
            dict(other._types),
            dict(other.finished),
        )

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        require_schema(df, table)
        df = df.select(*table.columns)
        batch_path = f"{self.root}/{table.name}/batch=v{self._version + 1}-{uuid.uuid4().hex[:12]}"
        if partition_col := (
            table.date_column if table.day_folders else table.cohort_column
        ):
            repartition_for_write(df, partition_col).write.partitionBy(
                partition_col
            ).parquet(batch_path)
        else:
            df.write.parquet(batch_path)
        self._types[table.name] = dict(df.dtypes)
        self._written.add(batch_path)
        return self._cohorts(table, batch_path) if table.cohort_column else [batch_path]

    def _file_scan(
        self, table: Table, base_path: str | None, paths: list[str]
    ) -> DataFrame:
        """Return a memoized scan of ``paths``. Directories are immutable, so their files are listed only once."""
        cache_key = (table, *paths)
        if cache_key not in self._scans:
            options = {"basePath": base_path} if base_path else {}
            df = self.spark.read.schema(table.schema).options(**options).parquet(*paths)
            self._scans[cache_key] = (
                df if df.columns == table.columns else df.selectExpr(*table.columns)
            )
        return self._scans[cache_key]
