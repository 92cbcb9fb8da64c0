"""Keyword and skill extraction from job board advert requirements: per advert, per role and overall."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.functions.requirements import (
    SYNONYMS,
    RewriteRule,
    normalized_requirements,
)
from jobpanel.functions.terms import (
    build_bigrams,
    most_frequent_terms,
    bigram_contains_any,
    filter_bigrams_by_words,
)
from jobpanel.operators.board_features import with_content_columns
from jobpanel.operators.categories import ROLE_SLOTS
from jobpanel.operators.ranking import top_n_per_key
from jobpanel.operators.word_lists import TermSet, WordLists

MIN_WORD_LENGTH = 4
KEYWORD_CANDIDATES = 30
CLOUD_WORDS = 100

WORD, PAIR = "word", "pair"

_VERSION_KEY = ("uniqueid", "postdate", "jobtitle", "requirements")


def with_clean_requirements(
    adverts: DataFrame, synonyms: Sequence[RewriteRule] = SYNONYMS
) -> DataFrame:
    """Add ``clean_requirements``, the advert's requirements as a single normalised string."""
    return with_content_columns(
        adverts, clean_requirements=normalized_requirements("requirements", synonyms)
    )


def with_tokens(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add ``clean_requirements``, its ``tokens`` without stop words and short words, and their bigrams (``pairs``).

    Bigrams are built after filtering, so they can span removed words and list item boundaries.
    """
    long_words = F.regexp_extract_all(
        "clean_requirements", F.lit(f"[^ ]{{{MIN_WORD_LENGTH},}}+"), 0
    )
    tokenized = with_clean_requirements(adverts, word_lists.synonyms).withColumn(
        "tokens", long_words
    )
    filtered = word_lists.stop_words.drop(tokenized, "tokens", into="tokens")
    return filtered.withColumn("pairs", build_bigrams("tokens"))


def with_keywords(
    adverts: DataFrame, word_lists: WordLists, candidates: int = KEYWORD_CANDIDATES
) -> DataFrame:
    """Add the token columns, plus ``nouns`` and ``noun_pairs`` in descending order of frequency.

    Nouns are selected from the advert's most frequent words, and its most frequent bigrams are then filtered to
    those containing one of these nouns. ``candidates`` limits the size of both candidate lists.
    """
    top_words = with_tokens(adverts, word_lists).withColumn(
        "nouns", most_frequent_terms("tokens", candidates)
    )
    nouns = word_lists.nouns.keep(top_words, "nouns", into="nouns")
    return nouns.withColumn(
        "noun_pairs",
        filter_bigrams_by_words(
            most_frequent_terms("pairs", candidates), F.col("nouns")
        ),
    )


def with_skill_keywords(
    adverts: DataFrame, word_lists: WordLists, candidates: int = KEYWORD_CANDIDATES
) -> DataFrame:
    """Add the token columns and ``skill_keywords``, the advert's nouns and noun bigrams that are skill candidates.

    This is cheaper than ``with_keywords`` because it needs neither sorted terms nor the full noun lexicon.
    """
    top_words = with_tokens(adverts, word_lists).withColumn(
        "_words", most_frequent_terms("tokens", candidates, ordered=False)
    )
    nouns = word_lists.skill_nouns.keep(top_words, "_words", into="_words")
    bigrams = filter_bigrams_by_words(
        most_frequent_terms("pairs", candidates, ordered=False), F.col("_words")
    )
    return nouns.withColumn("skill_keywords", F.concat("_words", bigrams)).drop(
        "_words"
    )


def with_skill_scores(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Add the token columns and the distinct keyword counts ``soft_skills`` and ``hard_skills``."""
    scored = with_skill_keywords(adverts, word_lists)
    for skill_type, score_col in {"soft": "soft_skills", "hard": "hard_skills"}.items():
        scored = word_lists.skills(skill_type).keep(
            scored, "skill_keywords", into=score_col
        )
        scored = scored.withColumn(score_col, F.array_size(score_col))
    return scored.drop("skill_keywords")


def text_versions(observations: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate observations with ``agg_exprs`` into one row per advert and version of its requirements.

    Adverts are observed weekly but rarely edited, and processing a text costs far more than shuffling it.
    The result stays partitioned by advert.
    """
    return observations.repartition("uniqueid").groupBy(*_VERSION_KEY).agg(*agg_exprs)


def apply_per_text_version(
    observations: DataFrame, transform: Callable[..., DataFrame], *args
) -> DataFrame:
    """Compute ``transform(observations, *args)`` for one of the transforms above, once per text version.

    All non-key columns go through a shuffle, so drop unneeded ones first. A version has at most one
    observation per day and source.
    """
    non_key_cols = [name for name in observations.columns if name not in _VERSION_KEY]
    versions = text_versions(
        observations, F.collect_list(F.struct(*non_key_cols)).alias("_observations")
    )
    return (
        transform(versions, *args)
        .select("*", F.inline_outer("_observations"))
        .drop("_observations")
    )


def _explode_by_term_kind(adverts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each advert into two rows, with its words in one ``terms`` array and its bigrams in the other."""
    terms_by_kind = F.create_map(F.lit(WORD), "tokens", F.lit(PAIR), "pairs")
    return adverts.select(*columns, F.explode(terms_by_kind).alias("kind", "terms"))


def term_counts(observations: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return the occurrence, observation and advert counts and the first-seen date of each word and bigram.

    The per-advert aggregation reuses the partitioning of the text versions, so the second shuffle carries only
    one row per term and task.
    """
    versions = text_versions(
        observations,
        F.count("*").alias("visits"),
        F.min("downloaddate").alias("first_seen"),
    )
    # Distinct terms come first, for the observation count, followed by all terms, for the occurrence count.
    exploded_terms = (
        _explode_by_term_kind(
            with_tokens(versions, word_lists), "uniqueid", "visits", "first_seen"
        )
        .withColumn("distinct_terms", F.array_distinct("terms"))
        .withColumn("n_distinct", F.size("distinct_terms"))
        .select(
            "*", F.posexplode(F.concat("distinct_terms", "terms")).alias("pos", "term")
        )
    )
    per_advert = exploded_terms.groupBy("uniqueid", "kind", "term").agg(
        F.expr("sum(visits) FILTER (WHERE pos >= n_distinct) AS n"),
        F.expr("sum(visits) FILTER (WHERE pos < n_distinct) AS n_obs"),
        F.min("first_seen").alias("first_seen"),
    )
    return per_advert.groupBy("kind", "term").agg(
        F.sum("n").alias("n"),
        F.sum("n_obs").alias("n_obs"),
        F.count("*").alias("n_adverts"),
        F.min("first_seen").alias("first_seen"),
    )


def role_corpus(
    adverts: DataFrame, primary_roles: TermSet, *columns: Column | str
) -> DataFrame:
    """Return ``role`` and ``columns`` for each slot matching ``primary_roles``. A role in two slots gives two rows."""
    filtered = primary_roles.keep(
        adverts.select(F.array(*ROLE_SLOTS).alias("roles"), *columns),
        "roles",
        into="roles",
    )
    return filtered.select(F.explode_outer("roles").alias("role"), *columns).filter(
        "role IS NOT NULL"
    )


def _top_role_terms(
    adverts: DataFrame, term_lists: DataFrame, order: str, limit: int
) -> DataFrame:
    """Return the most frequent terms per role and kind with ``n`` and ``rank``, breaking ties by first occurrence.

    Only roles in the first slot of at least one advert are counted. Terms are aggregated before ranking, so a
    role's texts are never concatenated.
    """
    primary_roles = TermSet(
        adverts.select(F.col(ROLE_SLOTS[0]).alias("term")).distinct().dropna()
    )
    exploded_terms = role_corpus(
        term_lists, primary_roles, order, "kind", "terms"
    ).select("role", order, "kind", F.posexplode("terms").alias("pos", "term"))
    # Encode (advert, position) as one number to keep hash aggregation; a struct would force a sort aggregation.
    sort_key = F.expr(f"CAST({order} AS DECIMAL(19, 0)) * {2**31} + pos")
    counts = exploded_terms.groupBy("role", "kind", "term").agg(
        F.count("*").alias("n"), F.min(sort_key).alias("first")
    )
    return top_n_per_key(counts, ["role", "kind"], [F.desc("n"), "first"], limit).drop(
        "first"
    )


def role_keywords(
    adverts: DataFrame,
    word_lists: WordLists,
    order: str,
    candidates: int = KEYWORD_CANDIDATES,
) -> DataFrame:
    """Return the nouns among each role's most frequent words, and its most frequent bigrams containing one of them.

    ``adverts`` must have the role slot columns and an integer tie-breaker column named by ``order``.
    """
    term_lists = _explode_by_term_kind(
        with_tokens(adverts, word_lists), order, *ROLE_SLOTS
    )
    top_terms = _top_role_terms(adverts, term_lists, order, candidates)
    top_words = F.collect_list(F.when(F.col("kind") == WORD, F.col("term"))).over(
        Window.partitionBy("role")
    )
    with_nouns = word_lists.nouns.keep(
        top_terms.withColumn("nouns", top_words), "nouns", into="nouns"
    )
    return with_nouns.filter(bigram_contains_any("term", "nouns")).drop("nouns")


def role_term_weights(
    adverts: DataFrame, word_lists: WordLists, order: str, max_words: int = CLOUD_WORDS
) -> DataFrame:
    """Return word cloud data per role: a title and the top words, weighted relative to the most frequent one."""
    term_lists = with_tokens(adverts, word_lists).withColumns(
        {"kind": F.lit(WORD), "terms": F.col("tokens")}
    )
    role = F.col("role")
    title = F.when(role.contains("Hospitality"), "Hospitality, Hotels, Food").otherwise(
        F.replace(role, F.lit("/"), F.lit(" and "))
    )
    weight = F.col("n") / F.max("n").over(Window.partitionBy("role", "kind"))
    top_terms = _top_role_terms(adverts, term_lists, order, max_words)
    return top_terms.select(
        "role", title.alias("label"), "term", "n", "rank", weight.alias("weight")
    )
