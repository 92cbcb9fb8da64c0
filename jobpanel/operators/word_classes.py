"""Part-of-speech (POS) tagging for requirement words missing from the lexicon, so new nouns can become keywords.

Words are tagged without sentence context. As in the TnT tagger (Brants, 2000), an unknown word is scored using the tag
distributions of known words that share its suffixes. Longer suffixes get more weight, as do words with matching
initial capitalization.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.operators.keywords import text_versions, with_tokens
from jobpanel.operators.ranking import first_per_key, with_global_row_number
from jobpanel.operators.skew import salted_lookup_join
from jobpanel.operators.word_lists import NOUN_CLASSES, WordLists, next_entry_id
from jobpanel.schemas import WORD_LISTS

MAX_SUFFIX_LENGTH = 4
DEFAULT_CLASS = "NN"

# Source of a word's POS tag.
LISTED = "listed"
PREDICTED = "predicted"
HELD_OUT = "held_out"

# Pseudocount added to each suffix's total to down-weight rare suffixes.
_SMOOTHING = 3
# Relative weight of features that ignore capitalization.
_CASE_INSENSITIVE_WEIGHT = 0.1


def requirement_words(observations: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each distinct content word in the board's requirements as ``term``, with its occurrence count ``n``."""
    versions = with_tokens(
        text_versions(observations, F.count("*").alias("visits")), word_lists
    )
    words = versions.select("visits", F.explode_outer("tokens").alias("term"))
    return words.groupBy("term").agg(F.sum("visits").alias("n")).dropna()


def labelled_terms(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Union the word lists' lexicon (rank 0) and the dictionary (rank 1) as (term, label, rank) rows."""
    lexicon = entries.filter("kind = 'pos'").selectExpr("term", "label", "0 AS rank")
    return lexicon.union(dictionary.selectExpr("term", "label", "1")).filter(
        "label IS NOT NULL"
    )


def _is_held_out() -> Column:
    """Select one eighth of all terms by hash, so the holdout split is the same across runs and tables."""
    return F.sha2("term", 256) < "2"


def _word_shape() -> Column:
    """Encode ``term`` as the model's only input: its capitalization and suffix, ignoring surrounding non-letters."""
    stripped = F.regexp_extract("term", r"(?s)\p{L}(?:.*\p{L})?", 0)
    return F.concat(
        F.when(stripped.rlike(r"^\p{Lu}"), "A").otherwise("a"),
        F.lower(F.right(stripped, F.lit(MAX_SUFFIX_LENGTH))),
    )


def _explode_suffix_features(shapes: DataFrame) -> DataFrame:
    """Emit a feature (``clue``) and ``weight`` for each suffix of a shape, including the empty one, cased and uncased."""
    suffixes = shapes.withColumn(
        "length", F.explode(F.expr("sequence(0, length(shape) - 1)"))
    )
    case_variants = suffixes.withColumn(
        "initial", F.explode(F.expr("array(left(shape, 1), '*')"))
    )
    weight = F.expr(
        f"pow(2, length) * IF(initial = '*', {_CASE_INSENSITIVE_WEIGHT}, 1)"
    )
    return case_variants.select(
        *shapes.columns,
        F.expr("initial || right(shape, length) AS clue"),
        weight.alias("weight"),
    )


def predict_classes(words: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``guess``, the most likely POS tag for each ``term`` given the training ``examples`` (term, label).

    Ties are broken alphabetically. Without examples, every word is tagged as a noun. ``words`` is read three times.
    """
    shapes = (
        examples.select("term", "label")
        .distinct()
        .select(_word_shape().alias("shape"), "label")
    )
    counts = _explode_suffix_features(shapes).groupBy("clue", "label").count()
    votes = counts.withColumn(
        "vote",
        F.col("count") / (F.sum("count").over(Window.partitionBy("clue")) + _SMOOTHING),
    )
    feature_votes = votes.groupBy("clue").agg(
        F.collect_list(F.struct("label", "vote")).alias("votes")
    )

    encoded = words.withColumn("shape", _word_shape())
    features = salted_lookup_join(
        _explode_suffix_features(encoded.select("shape").distinct()),
        feature_votes,
        ["clue"],
        ["shape"],
        how="inner",
    )
    grouped_votes = features.select("shape", "weight", F.inline("votes")).groupBy(
        "shape", "label"
    )
    scores = grouped_votes.agg(
        F.round(F.sum(F.col("weight") * F.col("vote")), 9).alias("score")
    )
    top_labels = first_per_key(
        scores, ["shape"], [F.desc("score"), "label"]
    ).selectExpr("shape", "label AS guess")
    predictions = salted_lookup_join(encoded, top_labels, ["shape"], spread_by=["term"])
    return predictions.select(
        *words.columns, F.coalesce("guess", F.lit(DEFAULT_CLASS)).alias("guess")
    )


def held_out_words(dictionary: DataFrame) -> DataFrame:
    """Return the dictionary terms held out from training, each with all its ``labels`` and an occurrence count of 0."""
    held_out = dictionary.filter(_is_held_out() & F.isnotnull("label"))
    return held_out.groupBy("term").agg(
        F.lit(0).cast("long").alias("n"), F.collect_set("label").alias("labels")
    )


def tag_words(words: DataFrame, labelled: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``word_class``, ``is_noun`` and ``evidence`` (the tag's source) to ``words`` (term, labels).

    Words in ``labelled`` keep their best-ranked tag, with ties favouring nouns because nouns become keywords. All
    other tags are predicted from the ``examples`` that are not held out. Held-out words, identified by non-null
    ``labels``, always get a predicted tag.
    """
    known_labels = first_per_key(
        labelled, ["term"], ["rank", ~F.col("label").isin(*NOUN_CLASSES), "label"]
    )
    tag_source = (
        F.when(F.isnotnull("labels"), HELD_OUT)
        .when(F.isnotnull("label"), LISTED)
        .otherwise(PREDICTED)
    )
    word_class = F.when(tag_source == LISTED, F.col("label")).otherwise(F.col("guess"))
    return (
        predict_classes(words, examples.filter(~_is_held_out()))
        .join(known_labels, "term", "left")
        .withColumns(
            {
                "word_class": word_class,
                "is_noun": word_class.isin(*NOUN_CLASSES),
                "evidence": tag_source,
            }
        )
        .drop("guess", "label", "rank")
    )


def with_accuracies(tagged: DataFrame) -> DataFrame:
    """Replace ``labels`` with the holdout accuracy of the model and of a baseline that always predicts a noun."""
    predictions = {
        "model_accuracy": F.col("word_class"),
        "baseline_accuracy": F.lit(DEFAULT_CLASS),
    }
    accuracies = tagged.agg(
        *(
            F.avg(F.array_contains("labels", pred).cast("int"))
            for pred in predictions.values()
        )
    ).first()
    return tagged.drop("labels").withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in zip(predictions, accuracies)
        }
    )


def new_lexicon_entries(predictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Build a ``pos`` entry for each row of ``predictions`` (term, label), with IDs continuing from ``entries``."""
    with_ids = with_global_row_number(
        predictions.withColumn("kind", F.lit("pos")),
        ["term"],
        "entry_id",
        next_entry_id(entries),
    )
    return with_ids.select(*WORD_LISTS.columns)
