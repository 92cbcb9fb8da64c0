"""Hot key detection and salting for skewed joins and shuffles."""

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import get_shuffle_partitions

# Several salt buckets can hash to the same partition, so each is sized to a fraction of an average partition.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKET_ROWS = 500
# Bounds on the number of items a frequent-items sketch tracks. The upper bound is Spark's limit.
_SMALLEST_SKETCH = 10_000
_LARGEST_SKETCH = 1_000_000
_SKETCH_MERGE_TASKS = 200
# Spark scans map literals linearly, so use a join when there are more hot keys than this.
_MAX_INLINED_KEYS = 100

SaltCounts = dict[int, int]


def _tree_aggregate_sketches(df: DataFrame, sketches: Sequence[Column]) -> list:
    """Return the row count and each sketch's (value, count) pairs, merging in stages to avoid a single-task merge."""
    row_count = F.array(
        F.struct(F.lit(0).cast("long").alias("item"), F.count("*").alias("count"))
    )
    partials = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        F.array(row_count, *sketches).alias("lists")
    )
    item_counts = partials.select(F.posexplode("lists")).select("pos", F.inline("col"))
    totals = (
        item_counts.groupBy("pos", "item")
        .agg(F.sum("count").alias("n"))
        .filter(f"pos = 0 OR n > {_MIN_BUCKET_ROWS}")
    )
    rows = totals.collect()
    row_counts, *top_items = (
        [(row.item, row.n) for row in rows if row.pos == pos]
        for pos in range(len(sketches) + 1)
    )
    return [sum(n for _, n in row_counts), *top_items]


def salts_for_hot_keys(
    df: DataFrame, *keys: Sequence[str], min_partitions: int = 1
) -> list[SaltCounts]:
    """For each key, map the hashes of its hot values to the number of salt buckets they need.

    All keys are profiled in one pass using fixed-size sketches. Estimation errors affect partition balance, not
    correctness. Buckets are sized for the session's shuffle partition count or ``min_partitions``, whichever is larger.
    """
    n_partitions = max(get_shuffle_partitions(df.sparkSession), min_partitions)
    # At most n_buckets values can exceed the bucket size, so the top n_buckets items are enough.
    n_buckets = min(_BUCKETS_PER_PARTITION * n_partitions, _LARGEST_SKETCH)
    sketch_size = min(max(10 * n_buckets, _SMALLEST_SKETCH), _LARGEST_SKETCH)
    sketches = [
        F.expr(f"approx_top_k(xxhash64({', '.join(key)}), {n_buckets}, {sketch_size})")
        for key in keys
    ]
    is_small_job = sketch_size == _SMALLEST_SKETCH
    n_rows, *top_items = (
        df.agg(F.count("*"), *sketches).first()
        if is_small_job
        else _tree_aggregate_sketches(df, sketches)
    )
    bucket_size = max(n_rows / n_buckets, _MIN_BUCKET_ROWS)
    return [
        {
            value: ceil(count / bucket_size)
            for value, count in items
            if count > bucket_size
        }
        for items in top_items
    ]


def _with_salt_count(df: DataFrame, key: Sequence[str], salts: SaltCounts) -> DataFrame:
    """Set ``_salt`` to the number of salt buckets for each row's key. The sketch bounds the size of ``salts``."""
    if not salts:
        return df.withColumn("_salt", F.lit(1))
    hash_expr = f"xxhash64({', '.join(key)})"
    if len(salts) <= _MAX_INLINED_KEYS:
        hot_keys = ", ".join(f"{value}L, {count}" for value, count in salts.items())
        return df.withColumn(
            "_salt", F.expr(f"coalesce(map({hot_keys})[{hash_expr}], 1)")
        )
    salt_entries = F.explode(F.from_json(F.lit(json.dumps(salts)), "MAP<STRING, INT>"))
    hot_keys = (
        df.sparkSession.range(1, numPartitions=1)
        .select(salt_entries)
        .selectExpr("bigint(key) _hash", "value _salt")
    )
    return (
        df.join(F.broadcast(hot_keys), F.expr(f"{hash_expr} = _hash"), "left")
        .drop("_hash")
        .fillna(1, "_salt")
    )


def with_salt(
    df: DataFrame, key: Sequence[str], spread_by: Sequence[str], salts: SaltCounts
) -> DataFrame:
    """Set ``_salt`` to each row's salt bucket, which is 0 unless the key is hot."""
    return _with_salt_count(df, key, salts).withColumn(
        "_salt", F.pmod(F.hash(*spread_by), F.col("_salt"))
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    salts: SaltCounts | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size with few rows per key. ``how`` must be an inner or left join type.

    Fact rows with a hot key (including null) are salted by hashing the ``spread_by`` columns, and matching lookup
    rows are replicated once per salt bucket. This adds only a few rows per shuffle partition. Milder skew is left to
    Spark's adaptive skew join. Unless ``salts`` is given, ``facts`` is computed twice, so it should be cheap to scan.
    """
    if salts is None:
        (salts,) = salts_for_hot_keys(facts, key)
    if not salts:
        return facts.join(lookup, list(key), how)
    salted = with_salt(facts, key, spread_by, salts)
    n_buckets = F.col("_salt")
    replicated = _with_salt_count(lookup, key, salts).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")
