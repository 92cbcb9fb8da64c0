"""PII detection and masking using weak supervision.

Regex patterns generate candidate spans, and the labelers in ``pii_labelers`` vote on them. Expectation-maximisation
over all votes in the corpus estimates each labeler's accuracy per PII kind, which turns the votes into weak labels.
A logistic classifier is trained on those labels using features the labelers ignore: hashed context words and the
span's character shape. Its log odds are added to those of the votes. This lets it detect names missing from the
gazetteer in contexts typical of listed names, and override a single vote in contexts where they never appear.

All text and span processing uses Spark SQL expressions. Model fitting only needs vote pattern counts and a bounded
sample of hashed features.
"""

import json
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.frames import left_join_results, bounded_sample, stored, text_key
from jobpanel.llm.pii_labelers import (
    FINDERS,
    KINDS,
    PRIOR_ACCURACIES,
    is_plausible,
    is_valid,
    labeler_votes,
)
from jobpanel.llm.weak_supervision import (
    PRIOR_ACCURACY,
    estimate_accuracies,
    fit_log_likelihood_ratios,
)

N_FEATURES = 1 << 14
SPANS_PER_CLASS = 4000

_CONTEXT_CHARACTERS = 48
# Most candidates are not PII, so a span's log odds must exceed this threshold.
_MIN_EVIDENCE = 1.0

LabelerAccuracies = dict[str, dict[str, float]]


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler by kind, and the classifier's weight for each hashed feature."""

    accuracies: LabelerAccuracies
    weights: list[float]


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return all finder matches in each distinct text, with their context and distance from the previous match."""
    prefilter_cols = {
        pattern: f"clue{i}"
        for i, pattern in enumerate(dict.fromkeys(finder.clue for finder in FINDERS))
    }
    text = F.col("text")
    flagged_df = docs.select(
        text,
        *(text.rlike(pattern).alias(name) for pattern, name in prefilter_cols.items()),
    )
    match_exprs = [
        F.when(
            F.col(prefilter_cols[finder.clue]) & text.rlike(finder.pattern),
            F.struct(
                text_key().alias("key"),
                F.lit(i).alias("finder"),
                F.regexp_extract_all(text, F.lit(finder.pattern), 0).alias("values"),
                F.split(text, finder.pattern).alias("gaps"),
            ),
        )
        for i, finder in enumerate(FINDERS)
    ]
    matches_df = flagged_df.select(F.inline(F.array(*match_exprs))).filter(
        F.col("finder").isNotNull()
    )
    following_gaps = F.slice("gaps", 2, F.size("values")).alias("following")
    exploded_df = matches_df.select(
        "key",
        "finder",
        F.posexplode(F.arrays_zip("values", "gaps", following_gaps)).alias(
            "number", "match"
        ),
    )
    return (
        exploded_df.filter(F.col("match.values").isNotNull())
        .select(
            *("key", "finder", "number"),
            F.col("match.values").alias("value"),
            F.length("match.gaps").alias("distance"),
            F.right("match.gaps", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left("match.following", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )


def _hash_features() -> Column:
    """Hash a candidate's classifier features. The first word of a name is left to the gazetteer labeler."""
    before = F.lower("before")
    after = F.lower("after")
    value = F.col("value")
    shape = F.left(value, F.lit(_CONTEXT_CHARACTERS))
    for pattern, replacement in ((r"\p{Lu}", "A"), (r"\p{Ll}", "a"), (r"\p{N}", "0")):
        shape = F.regexp_replace(shape, pattern, replacement)
    features = [
        *(
            F.regexp_extract(before, r"(?U)(?:(\w++)\W++)?(\w*+)(\W*+)\z", group)
            for group in (1, 2, 3)
        ),
        *(
            F.regexp_extract(after, r"(?U)^(\W*+)(\w*+)\W*+(\w*+)", group)
            for group in (1, 2, 3)
        ),
        F.regexp_replace(shape, r"(.)\1++", "$1"),
        F.regexp_replace(shape, "a++", "a"),
        F.floor(F.log2(F.length(value))),
        F.when(F.col("kind") == "name", F.substring_index(value, " ", -1)).otherwise(
            F.left(value, F.lit(3))
        ),
    ]
    return F.array(
        *(F.hash("kind", F.lit(i), feature) for i, feature in enumerate(features))
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return the candidate spans of each distinct text as (key, kind, start, end, is_base, votes, features)."""
    match_window = Window.partitionBy("key", "finder").orderBy("number")
    spans_df = _find_matches(docs).withColumns(
        {
            "kind": F.lit([finder.kind for finder in FINDERS])[F.col("finder")],
            "end": F.sum(F.col("distance") + F.length("value"))
            .over(match_window)
            .cast("int"),
        }
    )
    return spans_df.filter(is_plausible()).select(
        *("key", "kind"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (
            F.lit([finder.is_base for finder in FINDERS])[F.col("finder")] & is_valid()
        ).alias("is_base"),
        F.struct(*(vote.alias(name) for name, vote in labeler_votes().items())).alias(
            "votes"
        ),
        _hash_features().alias("features"),
    )


def _estimate_accuracies(candidates: DataFrame) -> LabelerAccuracies:
    """Estimate each labeler's accuracy per kind from vote pattern counts.

    A vote has only three possible values, so the number of collected patterns is bounded regardless of corpus size.
    """
    labelers = candidates.schema["votes"].dataType.names
    pattern_counts = candidates.groupBy("kind", "votes").count().collect()
    prior = np.array([PRIOR_ACCURACIES.get(name, PRIOR_ACCURACY) for name in labelers])
    accuracies = {}
    for kind in KINDS:
        rows = np.reshape(
            sorted(
                (*votes, n) for row_kind, votes, n in pattern_counts if row_kind == kind
            ),
            (-1, len(labelers) + 1),
        )
        accuracies[kind] = dict(
            zip(
                labelers, estimate_accuracies(rows[:, :-1], rows[:, -1], prior).tolist()
            )
        )
    return accuracies


def _foldable_literal(values: list | dict, data_type: str) -> Column:
    """Build a JSON expression that Spark constant-folds into one literal, avoiding a call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _vote_log_odds(accuracies: LabelerAccuracies) -> Column:
    """Combine a candidate's votes into log odds. Votes for a kind with no estimated accuracies contribute zero."""
    total_log_odds = F.lit(0.0)
    for labeler in next(iter(accuracies.values()), ()):
        log_odds = {
            kind: log(by_labeler[labeler] / (1 - by_labeler[labeler]))
            for kind, by_labeler in accuracies.items()
        }
        total_log_odds += F.col(f"votes.{labeler}") * F.zeroifnull(
            _foldable_literal(log_odds, "MAP<STRING, DOUBLE>")[F.col("kind")]
        )
    return total_log_odds


@scratch_tables()
def fit_span_model(
    candidates: DataFrame, spans_per_class: int = SPANS_PER_CLASS
) -> SpanModel:
    """Estimate labeler accuracies from all ``candidates`` and train the classifier on the resulting weak labels.

    Training uses at most ``spans_per_class`` distinct candidates per kind and label (positive, negative or abstain).
    """
    accuracies = _estimate_accuracies(candidates)
    labelled_df = candidates.select(
        "kind",
        F.signum(F.round(_vote_log_odds(accuracies), 6)).alias("verdict"),
        "features",
    )
    sample = sorted(
        bounded_sample(
            labelled_df, spans_per_class, ["features"], F.struct("kind", "verdict")
        ).collect()
    )
    if not sample:
        return SpanModel(accuracies, [0.0])
    kinds, labels, features = map(np.array, zip(*sample))
    weights = fit_log_likelihood_ratios(
        features % N_FEATURES,
        labels,
        np.unique(kinds, return_inverse=True)[1],
        N_FEATURES,
    )
    return SpanModel(accuracies, weights.round(2).tolist())


def _filter_accepted_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Keep all base spans, plus spans accepted by the classifier that are not contained in an earlier span."""
    weights = _foldable_literal(model.weights, "ARRAY<DOUBLE>")
    n_weights = F.lit(len(model.weights))
    log_odds = F.aggregate(
        "features",
        _vote_log_odds(model.accuracies),
        lambda acc, feature: acc + weights[F.pmod(feature, n_weights)],
    )
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.desc("is_base"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted_df = candidates.filter(F.col("is_base") | (log_odds > _MIN_EVIDENCE))
    return accepted_df.withColumn("reach", F.zeroifnull(max_previous_end)).filter(
        "is_base OR end > reach"
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping ``spans`` with a placeholder. Slicing a character array keeps this linear."""

    def build_masked_text(characters: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, length), "")

        def render_prefix_and_placeholder(span: Column) -> Column:
            prefix = slice_text(span["reach"], span["start"] - span["reach"])
            return F.when(
                span["start"] >= span["reach"],
                F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(
            F.array_join(F.transform(spans, render_prefix_and_placeholder), ""), suffix
        )

    return F.when(spans.isNull(), text).otherwise(
        F.transform(F.array(F.split(text, "")), build_masked_text)[0]
    )


@scratch_tables()
def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``pii_spans`` and ``masked_text``, where spans are replaced by placeholders such as ``[EMAIL]`` or ``[CARD]``.

    A span is (kind, start, end, is_base), with offsets in code points and an exclusive end. Spans are sorted by start,
    then by the order of ``KINDS``. Base spans are well-formed email and IP addresses, card numbers and international
    phone numbers; they are always kept, even when they overlap. Other spans are selected by the classifier, which is
    fitted on ``docs`` unless a ``model`` is given. Overlapping spans share one placeholder.

    Texts are never truncated. Duplicate texts get identical results and are deduplicated for fitting. A null or empty
    text has no spans and is returned unchanged. Empty input gives empty output. Existing columns with the same names
    as the output columns are overwritten, and all others are preserved.
    """
    candidates = stored(find_candidate_spans(docs))
    spans_df = _filter_accepted_spans(candidates, model or fit_span_model(candidates))
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    sortable_span = F.struct(
        "start", kind_order, F.struct("kind", "start", "end", "is_base").alias("span")
    )
    spans_by_text_df = spans_df.groupBy("key").agg(
        F.struct(
            F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"),
            F.sort_array(
                F.collect_list(F.struct("start", "reach", "end", "kind"))
            ).alias("cuts"),
        ).alias("pii_spans")
    )
    annotated_df = left_join_results(
        docs, text_key(), stored(spans_by_text_df, keep=True)
    )
    masked_df = annotated_df.withColumn(
        "masked_text", _mask_spans(F.col("text"), F.col("pii_spans.cuts"))
    )
    return masked_df.withColumn("pii_spans", F.coalesce("pii_spans.spans", F.array()))
