"""Top-N selection, ranking and row numbering without shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import materialize

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot key sends only a few rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, key_cols, [F.desc(name) for name in order_by])


def with_rank_range(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's rank range (``first`` to ``last``) and the group ``total`` to a histogram of counts ``n``.

    This allows exact quantiles while each window partition holds only one row per distinct value.
    """
    window = Window.partitionBy(*group_cols)
    last_rank = F.sum("n").over(window.orderBy(value_col))
    return histogram.withColumns(
        {
            "first": last_rank - F.col("n") + 1,
            "last": last_rank,
            "total": F.sum("n").over(window),
        }
    )


def median_from_ranks(value_col: str) -> Column:
    """Return a median aggregate over ``with_rank_range`` output, averaging the middle two values for even counts."""
    return F.avg(
        F.when(
            F.expr("2 * last >= total AND 2 * (first - 1) <= total"), F.col(value_col)
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "position", start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers ordered by ``order_by``, beginning at ``start``.

    Each range partition is sorted and numbered locally, then offset by the sizes of the preceding partitions.
    Only one count per partition is collected. The partitions are materialised first because their bounds are
    sampled and could change on recomputation.
    """
    partition_id = F.spark_partition_id()
    # monotonically_increasing_id stores the partition id in the upper bits and the row index in the lower 33 bits.
    local_index = F.monotonically_increasing_id() - F.shiftleft(
        partition_id.cast("bigint"), 33
    )
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        ordered.withColumns({"_range": partition_id, "_within": local_index})
    )
    partition_sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    position = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _within"
    )
    return indexed.withColumn(output_col, position).drop("_range", "_within")


def slice_rows(
    df: DataFrame, order_by: SortOrder, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset``, with their ``position``. ``order_by`` must have no ties."""
    remaining = (
        with_global_row_number(df, order_by)
        .filter(F.col("position") >= offset)
        .select("position", *df.columns)
    )
    return (
        remaining
        if limit is None
        else remaining.filter(F.col("position") < offset + limit)
    )
