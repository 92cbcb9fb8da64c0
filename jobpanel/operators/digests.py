"""Incremental aggregates (digests) of the classifieds history, used to build the daily work lists.

Each digest uses only associative, commutative operations: max, min, sum and set union. Merging new rows into an
existing digest therefore matches a full recomputation, regardless of batching or arrival order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.operators.profiles import union_reports
from jobpanel.schemas import COUNTED_SEGMENTS, INDEX_SEGMENT_COLUMNS, Table


def advert_facts(index: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Project index rows and observations onto the advert digest schema and union them."""
    snapshot_facts = snapshots.selectExpr(
        *(
            "uniqueadid",
            "1 AS n_observations",
            "postdate AS first_posted",
            "downloaddate AS last_seen",
        ),
        "adstatus <=> 'CLOSED' AS closed",
    )
    segments_expr = f"array(struct({', '.join(INDEX_SEGMENT_COLUMNS)})) AS segments"
    index_facts = index.selectExpr(
        "uniqueadid", "0 AS n_observations", "false AS closed", segments_expr
    )
    return snapshot_facts.unionByName(index_facts, allowMissingColumns=True)


def _aggregate_by_advert(df: DataFrame, n_observations: Column) -> DataFrame:
    return df.groupBy("uniqueadid").agg(
        n_observations.alias("n_observations"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_seen").alias("last_seen"),
        F.bool_or("closed").alias("closed"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("segments")))).alias(
            "segments"
        ),
    )


def merge_advert_facts(facts: DataFrame) -> DataFrame:
    """Merge facts into one digest row per advert. ``facts`` may include at most one existing digest row per advert."""
    return _aggregate_by_advert(facts, F.sum("n_observations"))


def deduplicate_advert_digest(digest: DataFrame) -> DataFrame:
    """Return the latest digest row for each advert. Every column is monotonic, so no ordering is needed."""
    return _aggregate_by_advert(digest, F.max("n_observations"))


def as_observations(adverts: DataFrame) -> DataFrame:
    """Map digest rows to observation columns so that they can be passed to ``classified_revisits``."""
    return adverts.selectExpr(
        "uniqueadid",
        "first_posted AS postdate",
        "IF(closed, 'CLOSED', NULL) AS adstatus",
    )


def merge_segment_digest(
    segments: DataFrame, new_index: DataFrame, changed_adverts: DataFrame
) -> DataFrame:
    """Update the segment digest from new index rows and the digest rows of changed adverts.

    An advert's ``last_seen`` propagates to every segment it has ever been listed in, including segments it is
    added to long after that observation.
    """
    last_seen_updates = changed_adverts.select(
        F.inline("segments"), F.lit(0).alias("n_adverts"), "last_seen"
    )
    count_updates = new_index.selectExpr(
        *INDEX_SEGMENT_COLUMNS, "1 AS n_adverts", "date(NULL) AS last_seen"
    )
    agg_exprs = F.sum("n_adverts").alias("n_adverts"), F.max("last_seen").alias(
        "last_seen"
    )
    return (
        union_reports([segments, last_seen_updates, count_updates])
        .groupBy(*INDEX_SEGMENT_COLUMNS)
        .agg(*agg_exprs)
    )


def merge_counted_segments(
    counted_segments: DataFrame, new_sector_counts: DataFrame
) -> DataFrame:
    return counted_segments.union(
        new_sector_counts.select(*COUNTED_SEGMENTS.columns)
    ).distinct()


def merge_day_counts(
    day_counts: DataFrame, new_rows: Mapping[Table, DataFrame]
) -> DataFrame:
    """Update the row counts per table and day with each table's ``new_rows``."""
    increments = [
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.date_column} AS day",
            "1L AS n_rows",
        )
        for table, df in new_rows.items()
    ]
    return (
        union_reports([day_counts, *increments])
        .groupBy("table_name", "day")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def segment_growth_from_digest(segments: DataFrame, additions: DataFrame) -> DataFrame:
    """Return each segment's previous, added and total advert counts. The digest already includes ``additions``."""
    totals = segments.selectExpr(*INDEX_SEGMENT_COLUMNS, "0L AS n_added", "n_adverts")
    return (
        totals.union(additions.selectExpr(*INDEX_SEGMENT_COLUMNS, "n_added", "0L"))
        .groupBy(*INDEX_SEGMENT_COLUMNS)
        .agg(F.sum("n_added").alias("n_added"), F.sum("n_adverts").alias("n_after"))
        .selectExpr(
            *INDEX_SEGMENT_COLUMNS,
            "n_after - n_added AS n_before",
            "n_added",
            "n_after",
        )
    )
