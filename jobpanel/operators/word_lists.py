"""Manually curated word lists and the lookups that apply them to adverts.

Each list's size is checked on first use. Small lists are inlined as literals in the query plan, which avoids shuffling
adverts. Larger lists use a broadcast join, and the largest use a shuffle join. All strategies give the same results.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.functions.requirements import SYNONYMS, RewriteRule
from jobpanel.functions.text import sql_literal
from jobpanel.operators.skew import salted_lookup_join

NOUN_CLASSES = ("NN", "NNS", "NNP", "NNPS")
CATEGORY_KINDS = ("role", "industry")

MAX_BROADCAST_ROWS = 100_000
# Spark scans map literals linearly, so above this size a broadcast join is faster.
_MAX_LINEAR_SEARCH_SIZE = 300
# Query planning time grows with the number of literals in an IN list.
_MAX_INLINED_ROWS = 3000


def next_entry_id(entries: DataFrame) -> int:
    return entries.selectExpr("coalesce(max(entry_id) + 1, 0)").first()[0]


def category_mappings(entries: DataFrame) -> DataFrame:
    """Return the latest category for each role or industry label. ``conflicting`` flags labels whose entries disagree."""
    labelled = entries.filter(f"kind IN {CATEGORY_KINDS} AND label IS NOT NULL")
    return labelled.groupBy("kind", "term").agg(
        F.max_by("label", "entry_id").alias("category"),
        F.count("*").alias("n_entries"),
        (F.min("label") != F.max("label")).alias("conflicting"),
    )


def _collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``_row`` ID and materialize the result so the IDs are stable across reads."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


class TermSet:
    """A set of terms, backed by a DataFrame's ``term`` column, for filtering arrays of words."""

    def __init__(self, entries: DataFrame, copy_limit: int = MAX_BROADCAST_ROWS):
        self._terms = entries.select("term")
        self._copy_limit = copy_limit

    @cached_property
    def _copied(self) -> list[Row] | None:
        return _collect_if_small(self._terms, min(self._copy_limit, _MAX_INLINED_ROWS))

    @cached_property
    def _can_be_broadcast(self) -> bool:
        return self._terms.count() <= self._copy_limit

    def keep(self, df: DataFrame, words_col: str, into: str) -> DataFrame:
        """Add column ``into`` with the elements of array ``words_col`` that are in the set."""
        return self._filtered(df, words_col, into, negation="")

    def drop(self, df: DataFrame, words_col: str, into: str) -> DataFrame:
        """Add column ``into`` with the elements of array ``words_col`` that are not in the set."""
        return self._filtered(df, words_col, into, negation="NOT")

    def _filtered(
        self, df: DataFrame, words_col: str, into: str, negation: str
    ) -> DataFrame:
        if self._copied is None:
            df = self._with_listed_words(df, words_col)
            predicate = "coalesce(array_contains(_listed, word), false)"
        else:
            terms = ", ".join(sql_literal(row.term) for row in self._copied)
            predicate = f"word IN ({terms})" if terms else "false"
        return df.withColumn(
            into, F.expr(f"filter({words_col}, word -> {negation} {predicate})")
        ).drop("_listed")

    def _with_listed_words(self, df: DataFrame, words_col: str) -> DataFrame:
        with_ids = _with_row_ids(df)
        exploded = with_ids.select(
            "_row", F.explode(F.array_distinct(words_col)).alias("term")
        )
        if self._can_be_broadcast:
            matches = exploded.join(F.broadcast(self._terms), "term", "left_semi")
        else:
            matches = salted_lookup_join(
                exploded,
                self._terms.distinct(),
                ["term"],
                spread_by=["_row"],
                how="left_semi",
            )
        matches_per_row = matches.groupBy("_row").agg(
            F.collect_list("term").alias("_listed")
        )
        return with_ids.join(matches_per_row, "_row", "left").drop("_row")


class CategoryMappings:
    """Mappings from the sites' role and industry labels to categories."""

    def __init__(self, entries: DataFrame, copy_limit: int):
        self._mappings = category_mappings(entries).select("kind", "term", "category")
        self._copy_limit = copy_limit

    @cached_property
    def _copied(self) -> list[Row] | None:
        return _collect_if_small(self._mappings, self._copy_limit)

    def recode(self, df: DataFrame, kinds: dict[str, str]) -> DataFrame:
        """Replace site labels with their categories, non-recursively. Unmapped labels are left unchanged.

        ``kinds`` maps each column to one of ``CATEGORY_KINDS``.
        """
        if self._copied is None or len(self._copied) > _MAX_LINEAR_SEARCH_SIZE:
            return self._recode_by_joins(df, kinds)
        categories = {
            name: F.try_element_at(self._map_constant(kind), name)
            for name, kind in kinds.items()
        }
        return df.withColumns(
            {name: F.coalesce(category, name) for name, category in categories.items()}
        )

    def _map_constant(self, kind: str) -> Column:
        items = (
            f"{sql_literal(row.term)}, {sql_literal(row.category)}"
            for row in self._copied
            if row.kind == kind
        )
        return F.expr(f"CAST(map({', '.join(items)}) AS MAP<STRING, STRING>)")

    def _recode_by_joins(self, df: DataFrame, kinds: dict[str, str]) -> DataFrame:
        can_broadcast = self._copied is not None
        recoded = df if can_broadcast else _with_row_ids(df)
        for name, kind in kinds.items():
            lookup = (
                self._mappings.filter(F.col("kind") == kind)
                .drop("kind")
                .toDF(name, "_category")
            )
            if can_broadcast:
                recoded = recoded.join(F.broadcast(lookup), name, "left")
            else:
                recoded = salted_lookup_join(
                    recoded, lookup, [name], spread_by=["_row"]
                )
            recoded = recoded.withColumn(name, F.coalesce("_category", name)).drop(
                "_category"
            )
        return recoded.select(*df.columns)


class WordLists:
    """The lists in the ``word_lists`` table and the synonym rules used to normalize text before matching."""

    def __init__(
        self,
        entries: DataFrame,
        copy_limit: int = MAX_BROADCAST_ROWS,
        synonyms: Sequence[RewriteRule] = SYNONYMS,
    ):
        self.entries = entries
        self.synonyms = synonyms
        self._copy_limit = copy_limit
        self._nouns = entries.filter(f"kind = 'pos' AND label IN {NOUN_CLASSES}")
        self._skills = entries.filter("kind = 'skill'")

    @cached_property
    def categories(self) -> CategoryMappings:
        return CategoryMappings(self.entries, self._copy_limit)

    @cached_property
    def stop_words(self) -> TermSet:
        return TermSet(self.entries.filter("kind = 'stop'"), self._copy_limit)

    @cached_property
    def nouns(self) -> TermSet:
        return TermSet(self._nouns, self._copy_limit)

    @cached_property
    def skill_nouns(self) -> TermSet:
        """Nouns that occur in a skill term. This set stays small regardless of lexicon size."""
        skill_words = self._skills.select(F.explode(F.split("term", " ")).alias("term"))
        return TermSet(
            self._nouns.join(skill_words, "term", "left_semi"), self._copy_limit
        )

    def skills(self, label: str | None = None) -> TermSet:
        """Return all skills, or only those with the given ``label`` (``soft`` or ``hard``)."""
        return TermSet(
            self._skills.filter(F.col("label") == label) if label else self._skills,
            self._copy_limit,
        )
