"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

A phrase's score is its minimum lift over all two-way splits. All inputs come from the merged stripes built by
``stripes``: their extensions are the candidate phrases, and their totals give the counts for each side of a split.
A phrase is subsumed if a longer phrase that extends it is about as frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables, get_shuffle_partitions
from jobpanel.llm.frames import stored
from jobpanel.llm.language_id import UNDETERMINED
from jobpanel.llm.stripes import (
    MAX_BLOOM_BLOCKS,
    explode_extensions,
    find_frequent_stripes,
)
from jobpanel.operators.ranking import top_n_per_key
from jobpanel.operators.skew import salted_lookup_join

SCORE_SCALE = 1000

# Number of partial per-language rankings that one task merges.
_FAN_IN = 256


def _filter_maximal_phrases(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer one. Counts never grow with length, so one-word extensions suffice."""
    candidates = explode_extensions(stripes.filter("prefix != ''"))
    right_extensions = stripes.filter("prefix != '' AND peak IS NOT NULL").selectExpr(
        "lang", "prefix", "NULL", "peak"
    )
    left_extensions = candidates.selectExpr(
        "lang", "substr(phrase, instr(phrase, ' ') + 1)", "NULL", "n"
    )
    return (
        candidates.selectExpr("*", "0L AS peak")
        .union(right_extensions)
        .union(left_extensions)
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("phrase_count"), F.max("peak").alias("peak"))
        .filter(f"100 * peak < {subsumed_percent} * phrase_count")
        .drop("peak")
    )


def _score_phrases(phrases: DataFrame, stripes: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split. Part k is its first k words, part -k the rest, and part 0 the corpus."""
    parts = (
        phrases.withColumn("words", F.split("phrase", " "))
        .withColumn(
            "part", F.explode(F.expr("sequence(1 - size(words), size(words) - 1)"))
        )
        .withColumn(
            "words",
            F.expr(
                "IF(part < 0, slice(words, 1 - part, size(words)), slice(words, 1, part))"
            ),
        )
        .select(
            "lang",
            "phrase",
            "phrase_count",
            "part",
            F.array_join("words", " ").alias("prefix"),
        )
    )
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("total").alias("total"))
    phrases_with_totals = (
        salted_lookup_join(
            parts, totals, ["lang", "prefix"], spread_by=["phrase"], how="inner"
        )
        .groupBy("lang", "phrase", "phrase_count")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("part", "total"))).alias(
                "totals"
            )
        )
    )
    decimal_type = "DECIMAL(19, 0)"
    score_expr = (
        f"(CAST(phrase_count AS {decimal_type}) * CAST(totals[0] AS {decimal_type}) * {SCORE_SCALE})"
        f" div (CAST(totals[k] AS {decimal_type}) * CAST(totals[-k] AS {decimal_type}))"
    )
    split_expr = f"struct({score_expr} AS score, k AS cut, totals[k] AS left_count, totals[-k] AS right_count)"
    min_split_expr = f"array_min(transform(sequence(1, int(size(totals) / 2)), k -> {split_expr})) AS weakest"
    return phrases_with_totals.selectExpr(
        "*", "totals[0] AS n_words", min_split_expr
    ).select(*phrases.columns, "n_words", "weakest.*")


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the top phrases per language over progressively fewer buckets, so no task ranks an entire language."""
    order = [F.desc("score"), F.desc("phrase_count"), "phrase"]
    n_buckets = get_shuffle_partitions(scored.sparkSession)
    while n_buckets > 1:
        bucketed = scored.withColumn(
            "part", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        scored = top_n_per_key(bucketed, ["lang", "part"], order, top)
        n_buckets = n_buckets // _FAN_IN
    return top_n_per_key(scored, ["lang"], order, top)


@scratch_tables()
def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
    top: int = 2000,
    most_filter_cells: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Return the ``top`` collocations for each language in ``docs`` (lang, text).

    Texts are never truncated, and only ASCII letters are lowercased. Words are split on spaces and tabs, and phrases
    never cross a line break or any of ``.,;:!?``. Candidates have 2 to ``max_words`` words and occur at least
    ``min_count`` times, including overlaps. A candidate is dropped if a longer one contains it and has at least
    ``subsumed_percent`` percent of its count.

    The output schema is (lang, rank, phrase, phrase_count, cut, left_count, right_count, n_words, score). The score is
    ``1000 * phrase_count * n_words // (left_count * right_count)`` in exact arithmetic, with the phrase split after
    its first ``cut`` words. The lowest-scoring split is used, with ties going to the earliest. Phrases are ranked by
    score, then count, then byte order.

    A null language is treated as ``und``, and null or empty text contributes no words. Duplicate rows are counted, and
    all other columns are ignored regardless of name. Empty input yields empty output. ``most_filter_cells`` caps the
    size of the broadcast Bloom filter and does not affect the result.
    """
    if max_words < 2 or min(min_count, subsumed_percent, top, most_filter_cells) < 1:
        raise ValueError(
            "Phrases need room for two words, and all other limits must be positive."
        )
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    stripes = find_frequent_stripes(texts, max_words, min_count, most_filter_cells)
    ranked = _rank_top_phrases(
        _score_phrases(
            stored(_filter_maximal_phrases(stripes, subsumed_percent)), stripes
        ),
        top,
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "phrase_count",
        "cut",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )
    return stored(ranked.select(*columns), keep=True)
