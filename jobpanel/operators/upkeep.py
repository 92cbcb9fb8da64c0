"""Table maintenance: incremental loads, archival of retired board adverts, and schema migration."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpanel.errors import InvalidTable
from jobpanel.operators.ranking import SortOrder, first_per_key
from jobpanel.schemas import BOARD_ARCHIVE

RETIREMENT_AGE_DAYS = 57

# Purge actions for a folder.
KEEP, DROP, REWRITE = "keep", "drop", "rewrite"


def select_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the batch's first row by ``order_by`` for each key not in ``existing`` (insert-or-ignore).

    Only the key columns of ``existing`` are read. Once the result is stored, replaying the batch returns no rows.
    """
    return first_per_key(batch, key, order_by).join(
        existing.select(*key), list(key), "left_anti"
    )


def segment_growth(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Count the adverts before, added by, and after a load for each segment of the classified index."""
    segment_cols = ["region", "subregion", "jobsector"]
    combined = existing.selectExpr(*segment_cols, "false AS is_new").union(
        added.selectExpr(*segment_cols, "true")
    )
    return combined.groupBy(*segment_cols).agg(
        F.count_if(~F.col("is_new")).alias("n_before"),
        F.count_if("is_new").alias("n_added"),
        F.count("*").alias("n_after"),
    )


def _retirement_reasons(run_date: date, age_days: int) -> dict[str, Column]:
    """Map each retirement reason to its predicate on live rows, highest priority first."""
    cutoff_date = run_date - timedelta(days=age_days)
    return {
        "closed": F.col("stat") == "CLOSED",
        "due": F.col("postdate") == cutoff_date,
        "overdue": F.col("postdate") < cutoff_date,
    }


def retiring_ids(
    live: DataFrame,
    run_date: date,
    catch_up: bool = False,
    age_days: int = RETIREMENT_AGE_DAYS,
) -> DataFrame:
    """Return the IDs of board adverts that were observed as closed or were posted exactly ``age_days`` ago.

    Matching on the exact age skips adverts whenever a run is missed; ``catch_up`` includes older adverts too. A
    failed page fetch does not trigger retirement.
    """
    reasons = _retirement_reasons(run_date, age_days)
    should_retire = reasons["closed"] | reasons["due"]
    return (
        live.filter(should_retire | reasons["overdue"] if catch_up else should_retire)
        .select("uniqueid")
        .distinct()
    )


def rows_to_archive(
    live: DataFrame, archive: DataFrame, retiring: DataFrame
) -> DataFrame:
    """Return the live observations of ``retiring`` adverts whose key is not yet in the archive."""
    key = list(BOARD_ARCHIVE.key)
    return live.join(retiring, "uniqueid", "left_semi").join(
        archive.select(*key), key, "left_anti"
    )


def exclude_retired_adverts(df: DataFrame, retired: DataFrame) -> DataFrame:
    """Filter out board rows whose advert ID is in ``retired``, regardless of date."""
    return df.join(retired.select("uniqueid").distinct(), "uniqueid", "left_anti")


def purge_actions(df: DataFrame, retired: DataFrame) -> DataFrame:
    """Return the total row count, retired row count and purge action for each ``folder`` of a board table.

    IDs in ``retired`` must be unique.
    """
    flagged = df.join(
        retired.selectExpr("uniqueid", "true AS is_retired"), "uniqueid", "left"
    )
    n_rows = F.count("*")
    n_retired = F.count("is_retired")
    return flagged.groupBy("folder").agg(
        F.min("postdate").alias("first_posted"),
        F.max("postdate").alias("last_posted"),
        n_rows.alias("n_rows"),
        n_retired.alias("n_retired"),
        F.when(n_retired == 0, KEEP)
        .when(n_retired == n_rows, DROP)
        .otherwise(REWRITE)
        .alias("action"),
    )


def retirement_report(
    index: DataFrame,
    live: DataFrame,
    archived: DataFrame,
    run_date: date,
    age_days: int = RETIREMENT_AGE_DAYS,
) -> DataFrame:
    """Report the reason and the affected row count per table for each advert retired by a catch-up run.

    ``index`` and ``live`` are the tables before the run, and ``archived`` holds the rows it archived.
    """
    reasons = _retirement_reasons(run_date, age_days)
    reason = F.coalesce(
        *(F.when(F.bool_or(condition), name) for name, condition in reasons.items())
    )
    report = (
        live.groupBy("uniqueid")
        .agg(reason.alias("reason"), F.count("*").alias("n_live"))
        .dropna()
    )
    for name, df in {"n_archived": archived, "n_unindexed": index}.items():
        report = report.join(
            df.groupBy("uniqueid").agg(F.count("*").alias(name)), "uniqueid", "left"
        )
    return report.fillna(0, ["n_archived", "n_unindexed"])


def tracked_adverts(index: DataFrame, live: DataFrame) -> DataFrame:
    """Return index membership, observation count and last-seen date for each board advert in either table."""
    advert_key = ["uniqueid", "postdate"]
    combined = live.select(*advert_key, "downloaddate").unionByName(
        index.select(*advert_key), allowMissingColumns=True
    )
    return combined.groupBy(*advert_key).agg(
        F.bool_or(F.isnull("downloaddate")).alias("in_index"),
        F.count("downloaddate").alias("n_live"),
        F.max("downloaddate").alias("last_seen"),
    )


def map_columns_by_name(
    df: DataFrame, schema: StructType, retained_cols: Sequence[str]
) -> DataFrame:
    """Cast ``df`` to ``schema`` by name, preserving ``retained_cols`` and setting all other columns to null."""
    missing_cols = [
        name
        for name in retained_cols
        if name not in df.columns or name not in schema.names
    ]
    if missing_cols:
        raise InvalidTable(
            f"Only columns of both schemas can be carried, not {', '.join(missing_cols)}."
        )
    return df.select(
        *(
            (F.col(field.name) if field.name in retained_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def map_columns_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by position. Both must have the same number of columns."""
    if len(df.columns) != len(schema):
        raise InvalidTable(
            f"{len(df.columns)} columns cannot be carried into {len(schema)} by position."
        )
    return map_columns_by_name(df.toDF(*schema.names), schema, schema.names)
