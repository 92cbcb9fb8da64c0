"""Shared DataFrame helpers for join keys, materialization, sampling, and joining results back to input rows."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.operators.graphs import connected_components
from jobpanel.operators.skew import salted_lookup_join

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_lock = Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_key() -> Column:
    """Return a 128-bit digest of ``text``, used as a join key to avoid shuffling the text itself."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32))


def row_key(text_digest: Column, doc_id: Column) -> Column:
    """Build a non-null composite key from a text digest and a nullable document id."""
    return F.concat(
        text_digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so concurrent callers are reference-counted: the first sets it and the last restores it.
    """
    with _shuffle_cleanup_lock:
        if not _shuffle_cleanup_ref_counts[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_ref_counts[spark] -= 1
            if not _shuffle_cleanup_ref_counts[spark]:
                del _shuffle_cleanup_ref_counts[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_CONF, _previous_cleanup_settings.pop(spark)
                )


def stored(df: DataFrame, keep: bool = False) -> DataFrame:
    """Materialize ``df`` and let Spark clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, keep)


def total(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _make_temporary_aliases(names: Sequence[str]) -> tuple[list[Column], list[Column]]:
    """Return expressions that alias columns to avoid clashes with internal ones, and expressions that restore them."""
    aliases = {f"_input{index}": name for index, name in enumerate(names)}
    aliased_cols = [
        F.col(f"`{name.replace('`', '``')}`").alias(alias)
        for alias, name in aliases.items()
    ]
    return aliased_cols, [F.col(alias).alias(name) for alias, name in aliases.items()]


def left_join_results(
    df: DataFrame, key: Column, results: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``, adding its non-key columns to ``df``.

    Unmatched rows get nulls. Hot keys are salted by ``id_column`` to spread their rows across tasks.
    """
    result_cols = [name for name in results.columns if name != "key"]
    aliased_cols, restored_cols = _make_temporary_aliases(
        [name for name in df.columns if name.lower() not in result_cols]
    )
    keyed = df.select(*aliased_cols, key.alias("key"), F.col(id_column).alias("_id"))
    return salted_lookup_join(keyed, results, ["key"], spread_by=["_id"]).select(
        *restored_cols, *result_cols
    )


def deduplicate_for_keys(
    df: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and return only the rows whose key is in ``keys_to_keep``."""
    aliased_cols, restored_cols = _make_temporary_aliases(df.columns)
    return (
        df.select(*aliased_cols, key.alias("key"))
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "semi")
        .select(*restored_cols)
    )


def bounded_sample(
    df: DataFrame, max_rows: int, hash_cols: Sequence[str], per: Column
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for each value of ``per``, taking the lowest hashes of ``hash_cols``.

    Each stratum is first prefiltered by hash to about twice that size, so that no task has to rank a whole stratum.
    """
    hashed = df.select(
        F.struct("*").alias("row"),
        per.alias("stratum"),
        (F.xxhash64(*hash_cols) / 2.0**64 + 0.5).alias("draw"),
    )
    stratum_sizes = hashed.groupBy("stratum").agg(
        F.approx_count_distinct("draw").alias("size")
    )
    with_sizes = salted_lookup_join(
        hashed, stored(stratum_sizes), ["stratum"], spread_by=["draw"], how="inner"
    )
    candidates = with_sizes.filter(
        F.col("draw") * F.col("size") <= 2 * max_rows + 50
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw", "row"))
    return (
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= max_rows)
        .select("row.*")
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes`` (node, ...): the representative node of its connected component in ``edges``."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Apply ``with_components`` and add ``component_id``, the minimum ``least_id`` in each component."""
    labelled = stored(with_components(nodes, edges))
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return salted_lookup_join(
        labelled, component_ids, ["component"], spread_by=["node"]
    )
