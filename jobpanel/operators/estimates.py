"""Low-cost estimates over all classifieds observations. Tasks shuffle small partial aggregates instead of rows."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.functions.text import LIST_SEPARATOR
from jobpanel.operators.classifieds import sector_vacancies
from jobpanel.operators.keywords import MIN_WORD_LENGTH
from jobpanel.operators.ranking import with_rank_range


def approx_distinct_by_period(
    snapshots: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct adverts and posters per day, per month and overall (``all``).

    Builds daily HyperLogLog sketches and merges them for longer periods. The standard error is under 1% at the
    default precision.
    """
    poster_hash = F.when(F.isnotnull("userhref"), F.xxhash64("userhref"))
    daily_sketches = snapshots.groupBy("downloaddate").agg(
        F.count("*").alias("n_obs"),
        F.hll_sketch_agg("uniqueadid", precision_bits).alias("adverts"),
        F.hll_sketch_agg(poster_hash, precision_bits).alias("posters"),
    )
    periods = F.expr(
        "array(string(downloaddate), left(string(downloaddate), 7), 'all')"
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_obs").alias("n_obs"),
            F.hll_sketch_estimate(F.hll_union_agg("adverts")).alias("n_adverts"),
            F.hll_sketch_estimate(F.hll_union_agg("posters")).alias("n_posters"),
        )
    )


def pay_quantiles(snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of offered pay per sector, without interpolation.

    Offers are recurring round figures, so an exact histogram is as small as a sketch.
    """
    vacancies_with_pay = sector_vacancies(
        snapshots.filter("compensation IS NOT NULL"), index
    )
    histogram = vacancies_with_pay.groupBy("jobsector", "compensation").agg(
        F.count("*").alias("n")
    )
    percentiles = (
        F.expr(f"min(compensation) FILTER (WHERE 100 * last >= {n} * total) AS p{n}")
        for n in (10, 50, 90)
    )
    ranked = with_rank_range(histogram, ["jobsector"], "compensation")
    return ranked.groupBy("jobsector").agg(F.sum("n").alias("n_obs"), *percentiles)


def _frequent_words_per_batch(
    batches: Iterator[pa.RecordBatch], error: float
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's counts of words with relative frequency above ``error``, and its total under a null term."""
    for batch in batches:
        text = pc.replace_substring(batch["description"], LIST_SEPARATOR, " ")
        tokens = pc.split_pattern(text, " ").flatten()
        words = tokens.filter(pc.greater_equal(pc.utf8_length(tokens), MIN_WORD_LENGTH))
        counts = pc.value_counts(words)
        frequent_words = counts.filter(
            pc.greater(counts.field("counts"), error * len(words))
        )
        yield pa.record_batch(
            {
                "term": frequent_words.field("values"),
                "n": frequent_words.field("counts"),
            }
        )
        yield pa.record_batch({"term": pa.nulls(1, words.type), "n": [len(words)]})


def frequent_terms(
    snapshots: DataFrame, support: float = 0.002, error: float = 0.0002
) -> DataFrame:
    """Find all words, in any script, with a relative frequency of at least ``support`` in advert descriptions.

    Each batch emits only words whose relative frequency in that batch exceeds ``error``, so the long tail of rare
    words is never shuffled. Counts are therefore underestimated by at most ``error * total_words``, and no word
    with a frequency below ``support - error`` is reported.
    """
    descriptions = snapshots.select("description").filter("description IS NOT NULL")
    batch_counts = descriptions.mapInArrow(
        partial(_frequent_words_per_batch, error=error), "term STRING, n BIGINT"
    )
    counts = materialize(batch_counts.groupBy("term").agg(F.sum("n").alias("n")))
    total_words = counts.filter("term IS NULL").agg(F.max("n")).scalar()
    terms = counts.filter("term IS NOT NULL").withColumn("total_words", total_words)
    return terms.filter(F.col("n") >= F.col("total_words") * (support - error))
