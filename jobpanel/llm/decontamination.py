"""Detect benchmark contamination in documents, even when an item's numbers, names or units have been changed.

Documents and items are converted to the canonical forms in ``templates``, and their n-gram windows are joined by hash.
Windows that match at the same offset form an alignment, which is accepted if its slot substitutions are consistent:
numbers may vary freely, while names and units must map one-to-one.

Many items may share an instruction or passage. To avoid join fan-out, a shared window is matched once regardless of
how many items contain it. A text is aligned with an item only if it contains some of that item's unique (unshared)
words, or else the entire item.

Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.frames import left_join_results, stored, text_key
from jobpanel.llm.templates import to_canonical_forms, is_slot, slot_value
from jobpanel.operators.skew import salted_lookup_join

# Benchmarks with more windows than this use a shuffle join instead of a broadcast. Each window is under 200 bytes.
MOST_BROADCAST_WINDOWS = 500_000

# Minimum non-slot words per window and per match. Slots alone would match any numeric table or list of names.
_PLAIN_PER_WINDOW, _PLAIN_PER_MATCH = 2, 4


def _has_plain_words(tokens: Column | str, min_words: int) -> Column:
    return F.size(F.filter(tokens, lambda token: ~is_slot(token))) >= F.least(
        F.size(tokens), F.lit(min_words)
    )


def _explode_windows(forms: DataFrame) -> DataFrame:
    """Emit one row per sliding ``window`` of ``width`` tokens, with its start position (``place``) and ``hash``."""
    n_windows = F.greatest(F.size("tokens") - F.col("width") + 1, F.lit(0))
    exploded = forms.select(
        "*",
        F.posexplode_outer(F.array_repeat(F.lit(True), n_windows)).alias(
            "place", "present"
        ),
    )
    window = F.slice("tokens", F.col("place") + 1, F.col("width"))
    return exploded.filter("present").withColumns(
        {"window": window, "hash": F.xxhash64(window)}
    )


def _covered_positions(window_starts: Column) -> Column:
    """Return the distinct word positions covered by the windows beginning at ``window_starts``."""
    return F.array_distinct(
        F.flatten(
            F.transform(
                window_starts,
                lambda start: F.sequence(start, start + F.col("width") - 1),
            )
        )
    )


def _fingerprint() -> Column:
    """Return an aggregate expression that fingerprints a set of windows and their positions."""
    return F.bit_xor(F.xxhash64("place", "hash")).alias("fingerprint")


def _deduplicate_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct canonical item form, with its ``windows`` and unique word positions (``own``)."""
    source_hash = F.xxhash64(
        F.regexp_replace(F.upper("text"), r"[^\p{L}\p{M}\p{N}]++", "")
    )
    forms = to_canonical_forms(
        benchmark.select("item_id", "text", source_hash.alias("source"))
    )
    valid_forms = forms.filter(
        (F.size("tokens") > 0) & _has_plain_words("tokens", _PLAIN_PER_MATCH)
    )
    first_occurrences = F.transform(
        "values", lambda value: F.zeroifnull(F.array_position("values", value))
    )
    items = stored(
        valid_forms.withColumn("values", F.zip_with("tokens", "words", slot_value))
        .groupBy(
            "is_template",
            "tokens",
            F.xxhash64("tokens", first_occurrences).alias("item"),
        )
        .agg(
            F.min(F.struct(F.isnull("item_id"), "item_id", "words")).alias("first"),
            F.min("source").alias("least_source"),
            F.max("source").alias("greatest_source"),
        )
        .withColumn("width", F.least(F.size("tokens"), F.lit(window)))
    )
    windows = _explode_windows(items).filter(
        _has_plain_words("window", _PLAIN_PER_WINDOW)
    )
    shared_flags = windows.groupBy("hash").agg(
        (F.min("least_source") != F.max("greatest_source")).alias("is_shared")
    )
    windows_by_item = (
        salted_lookup_join(
            windows, shared_flags, ["hash"], spread_by=["item"], how="inner"
        )
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "hash", "is_shared"))).alias(
                "windows"
            ),
            _fingerprint(),
        )
    )
    shared_windows = F.filter("windows", lambda w: w["is_shared"])
    return items.join(windows_by_item, "item").select(
        *(
            "item",
            "is_template",
            "width",
            "tokens",
            "first.item_id",
            "first.words",
            "windows",
            "fingerprint",
        ),
        F.array_except(
            _covered_positions(F.col("windows.place")),
            _covered_positions(shared_windows["place"]),
        ).alias("own"),
    )


class _BenchmarkIndex:
    """Deduplicated benchmark items. Lookups use a broadcast join for small benchmarks and a salted join otherwise."""

    def __init__(self, benchmark: DataFrame, window: int):
        self.items = stored(_deduplicate_items(benchmark, window))
        token_counts = (
            self.items.groupBy("is_template", "width")
            .agg(F.sum(F.size("tokens")).alias("n"))
            .collect()
        )
        self.is_small = sum(row.n for row in token_counts) <= MOST_BROADCAST_WINDOWS
        template_widths, folded_widths = (
            [row.width for row in token_counts if row.is_template == is_template]
            for is_template in (True, False)
        )
        self.widths = (
            F.when(F.col("is_template"), F.lit(template_widths))
            .otherwise(F.lit(folded_widths))
            .cast("ARRAY<INT>")
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if self.is_small:
            return df.join(F.broadcast(lookup_df), list(key), how)
        return salted_lookup_join(df, lookup_df, key, spread_by=["key"], how=how)


def _find_matching_windows(docs: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Return each distinct text's windows that occur in the benchmark, as (key, form, found_at, hash, found)."""
    forms = to_canonical_forms(docs.select(text_key().alias("key"), "text"))
    window_words = F.when(
        F.col("is_template"), F.slice("words", F.col("place") + 1, F.col("width"))
    ).otherwise(F.array())
    form = F.when(F.col("is_template"), F.col("width")).otherwise(-F.col("width"))
    columns = [
        "key",
        form.alias("form"),
        F.col("place").alias("found_at"),
        "hash",
        window_words.alias("found"),
    ]
    windows = _explode_windows(forms.withColumn("width", F.explode(benchmark.widths)))
    hashes = benchmark.items.select(F.explode("windows.hash").alias("hash")).distinct()
    # With a broadcast join, slice words only for matching windows. Otherwise, slice first to shrink the shuffle.
    if benchmark.is_small:
        return benchmark.join(windows, hashes, ["hash"]).select(*columns).distinct()
    return benchmark.join(windows.select(*columns), hashes, ["hash"]).distinct()


def _seeds(matches: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Return candidate alignments as (key, item, shift). A window covering a unique word identifies a single item."""
    windows = benchmark.items.select("item", "own", "width", F.inline("windows"))
    identifying_windows = windows.filter(
        F.arrays_overlap("own", _covered_positions(F.array("place")))
    ).select("item", "place", "hash")
    shift = (F.col("found_at") - F.col("place")).alias("shift")
    unique_word_seeds = benchmark.join(matches, identifying_windows, ["hash"]).select(
        "key", "item", shift
    )

    # Items with no unique words are looked up by the fingerprint of all their windows, once per window layout.
    fully_shared_items = benchmark.items.filter("size(own) = 0")
    layouts = fully_shared_items.selectExpr(
        "windows[0].hash", "windows[0].place", "windows.place"
    ).toDF("hash", "place", "places")
    expected_windows = benchmark.join(matches, layouts.distinct(), ["hash"]).select(
        "key",
        shift,
        F.xxhash64("hash", "places").alias("layout"),
        F.explode("places").alias("place"),
    )
    matched_windows = expected_windows.withColumn(
        "found_at", F.col("shift") + F.col("place")
    ).join(matches, ["key", "found_at"])
    span_fingerprints = matched_windows.groupBy("key", "shift", "layout", "form").agg(
        _fingerprint()
    )
    full_match_seeds = benchmark.join(
        span_fingerprints,
        fully_shared_items.select("fingerprint", "item"),
        ["fingerprint"],
    )
    return unique_word_seeds.union(
        full_match_seeds.select("key", "item", "shift")
    ).distinct()


def _has_slot_conflict(one: Column, other: Column) -> Column:
    """Check whether two slot substitutions violate a one-to-one mapping.

    Values that share a word, such as "Mary" and "Mary Ann", do not conflict.
    """

    def is_one_to_many(source_field: str, target_field: str) -> Column:
        target_words = (
            F.split(substitution[target_field], r"[\s-]")
            for substitution in (one, other)
        )
        return (one[source_field] == other[source_field]) & ~F.arrays_overlap(
            *target_words
        )

    return is_one_to_many("was", "now") | is_one_to_many("now", "was")


def _find_matched_positions(
    matches: DataFrame, benchmark: _BenchmarkIndex, min_consistency: float
) -> DataFrame:
    """Return the item positions covered by consistent alignments, and whether any slot changed, per text and item."""
    windows = _explode_windows(benchmark.items).select(
        "item",
        "place",
        "hash",
        "window",
        F.slice("words", F.col("place") + 1, F.col("width")).alias("words"),
    )
    expected_windows = benchmark.join(_seeds(matches, benchmark), windows, ["item"])
    matched_windows = expected_windows.withColumn(
        "found_at", F.col("shift") + F.col("place")
    ).join(matches, ["key", "found_at", "hash"])
    aligned_words = matched_windows.select(
        "key",
        "item",
        "shift",
        "place",
        F.posexplode(F.arrays_zip("window", "words", "found")),
    )
    token, item_word, doc_word = (
        F.col(f"col.{name}") for name in ("window", "words", "found")
    )
    substitution = F.struct(
        slot_value(token, item_word).alias("was"),
        slot_value(token, doc_word).alias("now"),
    )
    alignments = aligned_words.groupBy("key", "item", "shift").agg(
        F.collect_set(F.col("place") + F.col("pos")).alias("places"),
        F.collect_set(F.when(substitution["was"].isNotNull(), substitution)).alias(
            "fillings"
        ),
        F.bool_or(is_slot(token) & (item_word != doc_word)).alias("changed"),
    )
    consistent_substitutions = F.filter(
        "fillings",
        lambda one: ~F.exists("fillings", lambda other: _has_slot_conflict(one, other)),
    )
    return (
        alignments.filter(
            F.size(consistent_substitutions) >= min_consistency * F.size("fillings")
        )
        .select("key", "item", "changed", F.explode("places").alias("place"))
        .groupBy("key", "item")
        .agg(
            F.collect_set("place").alias("places"),
            F.bool_or("changed").alias("reparameterised"),
        )
    )


def _detect_leaks(
    item_matches: DataFrame, min_matched_words: int, min_coverage: float
) -> DataFrame:
    """Return the items that meet the match thresholds per text, using each item's higher-coverage canonical form."""

    def meets_threshold(reference: Column | str, matched: Column | str) -> Column:
        return F.size(matched) >= F.least(
            F.lit(min_matched_words), min_coverage * F.size(reference)
        )

    confirmed_matches = item_matches.filter(
        meets_threshold("tokens", "places")
        & meets_threshold("own", F.array_intersect("own", "places"))
        & _has_plain_words(
            F.transform("places", lambda position: F.col("tokens")[position]),
            _PLAIN_PER_MATCH,
        )
    )
    matched_words = F.size("places").alias("matched_words")
    item_words = F.size("tokens").alias("item_words")
    leak = F.struct("item_id", matched_words, item_words, "reparameterised")
    sort_key = F.struct(
        F.size("places") / F.size("tokens"), ~F.col("is_template"), leak.alias("leak")
    )
    best_matches = confirmed_matches.groupBy("key", "item_id").agg(
        F.max(sort_key)["leak"].alias("leak")
    )
    return best_matches.groupBy("key").agg(
        F.sort_array(F.collect_list("leak")).alias("leaks")
    )


@scratch_tables()
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_matched_words: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.9,
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (item_id, text) found in each text, and a ``contaminated`` flag.

    Each leak is a struct of (item_id, matched_words, item_words, reparameterised), in that order. An item has leaked
    if n-grams of ``window`` words match at least ``min_matched_words`` or a ``min_coverage`` fraction of its words.
    The same threshold applies to its unique words: those outside any window shared with another item. Items shorter
    than a window (with no minimum length) or without unique words must match in full. Items with fewer than four
    non-slot words are not matched with slot substitutions. Duplicate items and reparameterised variants are
    deduplicated to their smallest id. Items with no words never match.

    The result depends only on ``text``, which is never truncated, so duplicate rows get identical results. Null or
    empty text is never flagged, and an empty benchmark flags nothing. Empty input yields empty output. Existing
    ``leaks`` and ``contaminated`` columns are overwritten; all other columns are preserved.
    """
    index = _BenchmarkIndex(benchmark, window)
    matched_positions = _find_matched_positions(
        stored(_find_matching_windows(docs, index)), index, min_consistency
    )
    item_matches = index.join(
        matched_positions,
        index.items.select("item", "item_id", "is_template", "tokens", "own"),
        ["item"],
    )
    leaks = stored(
        _detect_leaks(item_matches, min_matched_words, min_coverage), keep=True
    )
    return left_join_results(docs, text_key(), leaks).withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )
