"""Purge retired adverts from the board's live tables, rewriting only the affected partitions.

The live tables are partitioned by posting date. Adverts are revisited at weekly intervals from that date, so those
found closed by one day's scheduled visits fall in a seventh of the partitions, and those retired by age make up whole
partitions. A purge reads only the ids to choose an action per partition: keep it if it has no retired adverts, drop
it if it has only retired adverts, and rewrite it otherwise.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import (
    run_concurrently,
    materialize,
    scratch_tables,
    create_small_dataframe,
)
from jobpanel.operators.upkeep import (
    DROP,
    KEEP,
    REWRITE,
    purge_actions,
    exclude_retired_adverts,
)
from jobpanel.schemas import (
    BIGINT,
    BOARD_ARCHIVE,
    DATE,
    LIVE_BOARD_TABLES,
    TEXT,
    Table,
    build_schema,
)
from jobpanel.sources.store import Store

REPORT_SCHEMA = build_schema(
    table_name=TEXT,
    folder=TEXT,
    first_posted=DATE,
    last_posted=DATE,
    n_rows=BIGINT,
    n_retired=BIGINT,
    action=TEXT,
)


@dataclass(frozen=True)
class Purge:
    """A plan for deleting the ``retired`` advert ids from a table, with one ``purge_actions`` row per partition."""

    store: Store
    table: Table
    retired: DataFrame
    lines: list[Row]

    @classmethod
    def plan(cls, store: Store, table: Table, retired: DataFrame) -> "Purge":
        """Collect one action per partition to the driver. ``retired`` must have unique ids and is read repeatedly."""
        return cls(
            store,
            table,
            retired,
            purge_actions(store.read_with_folder(table), retired).collect(),
        )

    @property
    def n_rows(self) -> int:
        return sum(partition.n_rows for partition in self.lines)

    def _folders(self, *actions: str) -> list[str]:
        paths_by_name = self.store.folders_by_name(self.table)
        return [
            paths_by_name[partition.folder]
            for partition in self.lines
            if partition.action in actions
        ]

    def rows_at_stake(self) -> DataFrame:
        """Read the partitions that contain retired adverts. Must be called before ``apply``."""
        return self.store.read_folders(self.table, self._folders(DROP, REWRITE))

    def apply(self, new_rows: DataFrame | None = None) -> None:
        """Purge the table without committing. Any non-retired ``new_rows`` are appended in the same write."""
        rewrite_paths = self._folders(REWRITE)
        if rewrite_paths or new_rows is not None:
            df = self.store.read_folders(self.table, rewrite_paths)
            df = df if new_rows is None else df.unionByName(new_rows)
            self.store.append(self.table, exclude_retired_adverts(df, self.retired))
        self.store.drop_folders(self.table, self._folders(DROP, REWRITE))


def plan_purges(store: Store, retired: DataFrame) -> dict[Table, Purge]:
    """Plan the purges of the board index and the live observations."""
    purges = run_concurrently(
        store.spark,
        [partial(Purge.plan, store, table, retired) for table in LIVE_BOARD_TABLES],
    )
    return dict(zip(LIVE_BOARD_TABLES, purges))


@scratch_tables()
def purge_adverts(store: Store, retired: DataFrame, dry_run: bool = False) -> DataFrame:
    """Delete the ``retired`` advert ids from both live tables without committing, and return one row per partition."""
    purges = plan_purges(store, materialize(retired.select("uniqueid").distinct()))
    if not dry_run:
        run_concurrently(store.spark, [purge.apply for purge in purges.values()])
    report_rows = [
        (table.name, *partition)
        for table, purge in purges.items()
        for partition in purge.lines
    ]
    return create_small_dataframe(store.spark, report_rows, REPORT_SCHEMA)


def run_purge(spark: SparkSession, store_dir: str, dry_run: bool = False) -> DataFrame:
    """Delete archived adverts from the board index and live observations, and report the action for each partition.

    Both tables are committed atomically. With ``dry_run``, neither is modified.
    """
    store = Store(spark, store_dir)
    store.check(*LIVE_BOARD_TABLES, BOARD_ARCHIVE)
    report = purge_adverts(store, store.read(BOARD_ARCHIVE), dry_run)
    if not dry_run:
        store.commit()
    return report.orderBy(F.col("action") == KEEP, "table_name", "first_posted")
