"""Bigrams and term frequencies computed on each row's word array, without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it per array element."""
    return F.transform(F.array(value), func)[0]


def build_bigrams(words: Column | str) -> Column:
    """Return each pair of adjacent words as a space-separated bigram, in order."""
    length = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, length),
        F.slice(words, 2, length),
        lambda left, right: F.concat_ws(" ", left, right),
    )


def _find_run_starts(ordered: Column) -> Column:
    """Return the start index of each run of equal terms in a sorted array of (term, position)."""
    indexes = F.sequence(F.lit(0), F.size(ordered) - 1)
    return F.filter(
        indexes,
        lambda i: ~F.equal_null(F.get(ordered, i - 1)["term"], ordered[i]["term"]),
    )


def _rank_terms_by_run_length(ordered: Column, starts: Column) -> Column:
    """Rank the terms of the runs at ``starts`` by descending run length, breaking ties by first occurrence."""

    def build_sort_key(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(ordered))
        first = ordered[start]
        return F.struct(
            (start - end).alias("rarity"),
            first["at"].alias("at"),
            first["term"].alias("term"),
        )

    return F.sort_array(F.transform(starts, build_sort_key))["term"]


def most_frequent_terms(
    terms: Column | str, limit: int, ordered: bool = True
) -> Column:
    """Return the ``limit`` most frequent distinct terms in an array, breaking ties by first occurrence.

    Counting is sort-based, so long arrays cost O(n log n) rather than O(n^2). If ``ordered`` is false, counting is
    skipped for arrays with at most ``limit`` distinct terms.
    """
    indexed_terms = F.transform(
        terms, lambda term, position: F.struct(term.alias("term"), position.alias("at"))
    )
    ranked_terms = _evaluate_once(
        F.sort_array(indexed_terms),
        lambda ordered: _evaluate_once(
            _find_run_starts(ordered),
            lambda starts: _rank_terms_by_run_length(ordered, starts),
        ),
    )
    distinct_terms = F.array_distinct(terms)
    needs_counts = (
        F.size(distinct_terms) < F.size(terms)
        if ordered
        else F.size(distinct_terms) > limit
    )
    return F.slice(
        F.when(needs_counts, ranked_terms).otherwise(distinct_terms), 1, limit
    )


def bigram_contains_any(bigram: Column | str, words: Column | str) -> Column:
    """Check whether either word of ``bigram`` is in ``words``."""
    first = F.substring_index(bigram, " ", 1)
    second = F.substring_index(bigram, " ", -1)
    return F.array_contains(words, first) | F.array_contains(words, second)


def filter_bigrams_by_words(bigrams: Column | str, words: Column) -> Column:
    """Return the bigrams that contain at least one of ``words``."""
    return _evaluate_once(
        words,
        lambda vocab: F.filter(
            bigrams, lambda bigram: bigram_contains_any(bigram, vocab)
        ),
    )
