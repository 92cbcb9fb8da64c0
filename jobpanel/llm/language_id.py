"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase count,
multiplied by the bits needed to encode a phrase, estimates the text's cross-entropy under that language. A suffix
automaton built from the reference finds the phrases in one transition per byte.

Even the lowest cross-entropy may be high, so each language also gets a baseline estimated on held-out text. A text
that far exceeds the baseline of its best language is treated as unknown. Because it could be multilingual, such as an
article with long quotations, it is first rechecked with each chunk scored under its own best-matching language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import flatten_to_bytes, iter_slices, concat_ranges
from jobpanel.llm.frames import bounded_sample, stored

UNDETERMINED = "und"

_PASSAGE_CHARACTERS = 128
_SEGMENT_BYTES = 2048
# Chunk size for multilingual texts: the language may switch at each chunk boundary.
_CHUNK_BYTES = 128
_RAW_BITS_PER_BYTE = 8
# Phrases are strongly correlated, so a language must save this many bits to double its odds.
_BITS_PER_DOUBLING = 8
# Tolerances above a language's baseline entropy: a fraction of the gap to the raw byte cost for topic variation, a
# number of standard errors, and a fixed number of bits per text for a foreign name or an address.
_TOPIC_MARGIN = 0.2
_MOST_DEVIATIONS = 3
_SPARE_BITS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Reference length and automaton (state, byte, next state) rows for each language, in alphabetical order.

    The expected cost of an n-byte text in a language is ``usual_entropies`` bits per byte, with a standard error of
    ``spreads`` / sqrt(n).
    """

    languages: list[str]
    reference_bytes: list[int]
    transitions: list[np.ndarray]
    usual_entropies: list[float]
    spreads: list[float]


def _normalize_text() -> Column:
    """Lowercase ``text`` and keep only its words, separated by single spaces."""
    return F.trim(
        F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]{2,}+|[^\p{L}\p{M} ]", " ")
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton as (state, byte, next state) rows. Every substring is a path from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    depth = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = next_state = transitions[state][byte]
        if depth[next_state] > depth[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            depth.append(depth[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


def _phrase_bits(reference_bytes: int | list[int]) -> np.ndarray:
    """Return the bits needed to encode a phrase, as either a reference offset or one of 256 literal bytes."""
    return np.log2(np.add(reference_bytes, 256))


def _estimate_baseline_entropy(passages: list[str]) -> tuple[float, float]:
    """Estimate bits per byte and their spread by holding out every fourth passage. Medians are robust to label noise."""
    held_out = passages[3::4]
    reference = " ".join(text for i, text in enumerate(passages) if i % 4 != 3).encode()
    if not held_out:
        return _RAW_BITS_PER_BYTE, 0
    sizes = np.array([len(text.encode()) for text in held_out])
    parser = CrossParser(build_suffix_automaton(reference))
    rates = (
        count_phrases(pa.array(held_out), [parser])[:, 0]
        * _phrase_bits(len(reference))
        / sizes
    )
    return np.median(rates), 1.4826 * np.median(
        np.abs(rates - np.median(rates)) * np.sqrt(sizes)
    )


def _build_automaton_row(passages: pa.Table, max_bytes: int) -> pa.Table:
    texts = passages.sort_by("place")["passage"].to_pylist()
    reference, (baseline, spread) = " ".join(texts).encode()[:max_bytes], map(
        float, _estimate_baseline_entropy(texts)
    )
    row = {
        "n_bytes": len(reference),
        "transitions": build_suffix_automaton(reference).tobytes(),
    }
    return pa.Table.from_pylist(
        [
            {
                "lang": passages["lang"][0].as_py(),
                **row,
                "usual": baseline,
                "spread": spread,
            }
        ]
    )


@scratch_tables()
def fit_languages(
    labelled: DataFrame, rows_per_language: int = 1000, model_bytes: int = 256_000
) -> LanguageModel:
    """Fit a model on the rows of ``labelled`` (text, lang) that have a language label and at least one letter.

    Each reference consists of passages drawn uniformly from a sample of at most ``rows_per_language`` distinct texts.
    The ``model_bytes`` reference budget is split equally across languages, and an automaton has fewer than three
    transitions per byte, which bounds the model size. Raise the budget by about 50,000 for each language beyond five.
    """
    valid_df = labelled.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    sample_df = stored(
        bounded_sample(valid_df, rows_per_language, ["text"], F.col("lang")).select(
            "lang", _normalize_text().alias("letters")
        )
    )
    bytes_per_language = max(
        model_bytes // max(sample_df.select("lang").distinct().count(), 1), 1
    )
    passage_array = F.regexp_extract_all(
        "letters", F.lit(f".{{1,{_PASSAGE_CHARACTERS}}}"), 0
    )
    language_window = Window.partitionBy("lang").orderBy(
        F.xxhash64("passage"), "passage"
    )
    passage_bytes = F.octet_length("passage") + 1
    automata_df = (
        sample_df.select("lang", F.explode(passage_array).alias("passage"))
        .distinct()
        .withColumn("place", F.sum(passage_bytes).over(language_window) - passage_bytes)
        .filter(F.col("place") < bytes_per_language)
        .groupBy("lang")
        .applyInArrow(
            lambda passages: _build_automaton_row(passages, bytes_per_language),
            "lang STRING, n_bytes BIGINT, transitions BINARY, usual DOUBLE, spread DOUBLE",
        )
    )
    rows = sorted(automata_df.collect())
    languages, sizes, serialized, baselines, spreads = (
        [row[name] for row in rows] for name in automata_df.columns
    )
    transitions = [
        np.frombuffer(buffer, np.int32).reshape(-1, 3) for buffer in serialized
    ]
    return LanguageModel(languages, sizes, transitions, baselines, spreads)


class CrossParser:
    """A suffix automaton stored as a dense transition table, where a missing transition starts a new phrase.

    Each entry is twice the row offset of the next state, plus one if the byte starts a phrase. Row 0 means that no
    phrase is in progress. A byte absent from the reference also leads to row 0 and counts as a single-byte phrase.
    """

    def __init__(self, transitions: np.ndarray):
        state, byte, next_state = transitions.T
        alphabet = np.unique(byte)
        self._column = np.zeros(256, np.int32)
        self._column[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        table = np.ones((next_state.max() + 1, width), np.int32)
        is_root = state == 0
        table[:, self._column[byte[is_root]]] += 2 * width * next_state[is_root]
        table[state[~is_root], self._column[byte[~is_root]]] = (
            2 * width * next_state[~is_root]
        )
        self._table = table.ravel()

    def parse_afresh(
        self, columns: list[np.ndarray], n_segments: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse each segment from the initial state and return the phrase counts and final table entries.

        Segments must be ordered longest first. ``columns[i]`` holds byte i of every segment that is long enough.
        """
        entries, phrase_counts = np.zeros((2, n_segments), np.int32)
        for column in columns:
            next_entries = self._table.take(
                (entries[: len(column)] >> 1) + self._column.take(column)
            )
            entries[: len(column)] = next_entries
            phrase_counts[: len(column)] += next_entries & 1
        return phrase_counts, entries

    def resume(
        self, segment: np.ndarray, entry: int, fresh_final_entry: int
    ) -> tuple[int, int]:
        """Parse a segment from ``entry`` and return its phrase count delta versus a fresh parse, and its final entry.

        Stops early once both parses reach the same state, since they then agree. This usually takes only a few words.
        """
        table = self._table.data
        columns = self._column.data
        fresh_entry = 0
        delta = 0
        for byte in segment.data:
            entry = table[(entry >> 1) + columns[byte]]
            fresh_entry = table[(fresh_entry >> 1) + columns[byte]]
            delta += (entry & 1) - (fresh_entry & 1)
            if entry >> 1 == fresh_entry >> 1:
                return delta, fresh_final_entry
        return delta, entry


class SegmentCounts(NamedTuple):
    """For each segment in a batch: its text index, its byte length, and the phrases starting in it, counted per parser."""

    owners: np.ndarray
    lengths: np.ndarray
    phrases: np.ndarray


def parse_in_segments(
    texts: pa.Array, parsers: list[CrossParser], segment_bytes: int
) -> SegmentCounts:
    """Greedily parse each full text with each parser, counting phrases per segment of ``segment_bytes``.

    All segments are first parsed independently in a vectorised pass, then corrected sequentially using the final
    state of the preceding segment.
    """
    data, offsets = flatten_to_bytes(texts)
    segments_per_text = -(-np.diff(offsets) // segment_bytes)
    text_indices = np.repeat(np.arange(len(texts)), segments_per_text)
    starts = offsets[text_indices] + segment_bytes * concat_ranges(
        np.zeros_like(segments_per_text), segments_per_text
    )
    lengths = np.minimum(offsets[text_indices + 1] - starts, segment_bytes)
    longest_first = np.argsort(-lengths)
    sorted_starts = starts[longest_first]
    inverse_order = np.argsort(longest_first)
    n_longer = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    columns = [
        data[sorted_starts[:n] + position] for position, n in enumerate(n_longer)
    ]
    parser_counts = []
    for parser in parsers:
        counts, final_entries = (
            values[inverse_order].tolist()
            for values in parser.parse_afresh(columns, len(text_indices))
        )
        for i in np.flatnonzero(starts > offsets[text_indices]).tolist():
            delta, final_entries[i] = parser.resume(
                data[starts[i] : starts[i] + lengths[i]],
                final_entries[i - 1],
                final_entries[i],
            )
            counts[i] += delta
        parser_counts.append(counts)
    return SegmentCounts(text_indices, lengths, np.column_stack(parser_counts))


def count_phrases(
    texts: pa.Array, parsers: list[CrossParser], segment_bytes: int = _SEGMENT_BYTES
) -> np.ndarray:
    """Count the phrases in each full text's greedy parse, per parser. The result is independent of ``segment_bytes``."""
    text_indices, _, phrase_counts = parse_in_segments(texts, parsers, segment_bytes)
    return np.column_stack(
        [np.bincount(text_indices, counts, len(texts)) for counts in phrase_counts.T]
    )


def _is_within_baseline(
    bits: np.ndarray, n_bytes: np.ndarray, baseline: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Check whether each text's bits per byte are below the ``baseline`` entropy plus a length-dependent tolerance."""
    noise_margin = _MOST_DEVIATIONS * spread / np.sqrt(n_bytes) + _SPARE_BITS / n_bytes
    threshold = (
        baseline + _TOPIC_MARGIN * (_RAW_BITS_PER_BYTE - baseline) + noise_margin
    )
    return bits / n_bytes < np.minimum(threshold, _RAW_BITS_PER_BYTE)


def _is_within_baseline_by_chunk(
    texts: pa.Array, parsers: list[CrossParser], model: LanguageModel
) -> np.ndarray:
    """Apply ``_is_within_baseline`` to non-empty texts, scoring each chunk under its best language.

    The cost of each chunk includes the bits needed to encode the choice of language.
    """
    text_indices, lengths, phrase_counts = parse_in_segments(
        texts, parsers, _CHUNK_BYTES
    )
    bits = phrase_counts * _phrase_bits(model.reference_bytes) + np.log2(len(parsers))
    sum_by_text = partial(np.bincount, text_indices, minlength=len(texts))
    best_lang = bits.argmin(axis=1)
    n_bytes = sum_by_text(lengths)
    baseline, spread = (
        sum_by_text(lengths * np.take(stat, best_lang)) / n_bytes
        for stat in (model.usual_entropies, model.spreads)
    )
    return _is_within_baseline(sum_by_text(bits.min(axis=1)), n_bytes, baseline, spread)


def _predict_languages(
    texts: pa.Array, parsers: list[CrossParser], model: LanguageModel
) -> pa.Array:
    n_bytes = np.maximum(np.diff(flatten_to_bytes(texts)[1]), 1)
    bits = count_phrases(texts, parsers) * _phrase_bits(model.reference_bytes)
    # Cap the cost at the size of the uncompressed text.
    bits = np.minimum(bits, _RAW_BITS_PER_BYTE * n_bytes[:, None])
    best_lang = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    score = 1 / np.exp2((min_bits[:, None] - bits) / _BITS_PER_DOUBLING).sum(axis=1)
    is_known = _is_within_baseline(
        min_bits,
        n_bytes,
        np.take(model.usual_entropies, best_lang),
        np.take(model.spreads, best_lang),
    )
    recheck_indices = np.flatnonzero(~is_known & (n_bytes > _CHUNK_BYTES))
    if len(recheck_indices) and len(parsers) > 1:
        is_known[recheck_indices] = _is_within_baseline_by_chunk(
            texts.take(recheck_indices), parsers, model
        )
    fields = [
        pa.array(model.languages).take(best_lang),
        score,
        min_bits / n_bytes,
        is_known,
    ]
    return pa.StructArray.from_arrays(
        fields, ["lang", "score", "entropy", "known"], mask=texts.is_null()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1), ``lang_entropy`` (bits per byte) and ``lang_known``.

    The score is relative to the other trained languages. ``lang_known`` indicates whether the entropy is within the
    expected range for the predicted language and text length, so it is false for languages not seen in training. A
    text that mixes trained languages also counts as known and is assigned the language that fits it best overall.

    The result depends only on ``text``, which is never truncated, so duplicate rows get identical results. Ties,
    including scripts absent from every reference, resolve to the alphabetically first language with a score of at
    most 0.5. A text that is null or has no letters is marked unknown, with ``und``, score 0 and null entropy, as is
    every text if the model has no languages. Empty input gives empty output. Existing columns with the same names as
    the output columns are overwritten, and all others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_schema = (
        "STRUCT<lang: STRING, score: DOUBLE, entropy: DOUBLE, known: BOOLEAN>"
    )

    @F.arrow_udf(prediction_schema)
    def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parsers = [
            CrossParser(transitions)
            for transitions in broadcast_model.value.transitions
        ]
        for texts in iter_slices(batches, 8 << 20):
            yield _predict_languages(texts, parsers, broadcast_model.value)

    prediction = (
        cross_parse(F.when(_has_letter(), _normalize_text()))
        if model.languages
        else F.lit(None).cast(prediction_schema)
    )
    return docs.withColumn("lang_pred", prediction).withColumns(
        {
            "lang_pred": F.coalesce("lang_pred.lang", F.lit(UNDETERMINED)),
            "lang_score": F.coalesce("lang_pred.score", F.lit(0.0)),
            "lang_entropy": F.col("lang_pred.entropy"),
            "lang_known": F.coalesce("lang_pred.known", F.lit(False)),
        }
    )
