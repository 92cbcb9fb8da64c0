"""Map an advert's first three roles and industries to broad categories and encode them as dummy variables."""

import json
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import create_small_dataframe
from jobpanel.functions.text import empty_to_null, to_indicator, trimmed
from jobpanel.operators.board_features import with_content_columns
from jobpanel.operators.word_lists import WordLists
from jobpanel.schemas import TEXT, build_schema

ROLE_SLOTS = ("jobrole0", "jobrole1", "jobrole2")
INDUSTRY_SLOTS = ("indtype0", "indtype1", "indtype2")
SLOTS = {"role": ROLE_SLOTS, "industry": INDUSTRY_SLOTS}
CATEGORY_COLUMNS = ROLE_SLOTS + INDUSTRY_SLOTS

FLAG_LISTS = {"role": "role_flags", "industry": "industry_flags"}
_LABEL_LISTS = {"role": "roles", "industry": "industries"}


def with_categories(
    adverts: DataFrame, word_lists: WordLists, kinds: Iterable[str] = SLOTS
) -> DataFrame:
    """Add the three ``SLOTS`` columns of each kind. An empty label becomes null without shifting later labels."""
    labels = {
        slot: empty_to_null(trimmed(F.get(_LABEL_LISTS[kind], index), " []'"))
        for kind in kinds
        for index, slot in enumerate(SLOTS[kind])
    }
    slot_kinds = {slot: kind for kind in kinds for slot in SLOTS[kind]}
    return word_lists.categories.recode(
        with_content_columns(adverts, **labels), slot_kinds
    )


def slot_terms() -> dict[str, Column]:
    """Map each slot to a term like ``role:Finance``, or null if the slot is empty or duplicates an earlier one."""
    return {
        slot: F.expr(
            f"IF({slot} IN ({', '.join(slots[:index]) or 'NULL'}), NULL, concat('{kind}:', {slot}))"
        )
        for kind, slots in SLOTS.items()
        for index, slot in enumerate(slots)
    }


def explode_categories(adverts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per advert and distinct ``term``. ``leads`` marks the primary categories (slot 0)."""
    primary_slots = [slots[0] for slots in SLOTS.values()]
    structs = (
        F.struct(term.alias("term"), F.lit(slot in primary_slots).alias("leads"))
        for slot, term in slot_terms().items()
    )
    return adverts.select(*columns, F.inline(F.array(*structs))).filter(
        "term IS NOT NULL"
    )


class Dummy(NamedTuple):
    """A dummy variable: a category and the name of its 0/1 column."""

    kind: str
    category: str
    column: str

    @property
    def term(self) -> str:
        """The name used in reports and models, such as ``role:Finance``."""
        return f"{self.kind}:{self.category}"


class Vocabulary:
    """The role and industry categories to encode as dummy variables, in a fixed order."""

    def __init__(self, role: Iterable[str] = (), industry: Iterable[str] = ()):
        self.dummies: list[Dummy] = []
        for kind, categories in {"industry": industry, "role": role}.items():
            for position, category in enumerate(categories):
                # The position prevents name collisions between categories that differ only in case or punctuation.
                name = "_".join(
                    [f"{kind}{position}", *re.findall("[a-z0-9]+", category.lower())]
                )
                self.dummies.append(Dummy(kind, category, name))

    @classmethod
    def learn(cls, adverts: DataFrame) -> "Vocabulary":
        """Build a vocabulary of all primary (slot 0) categories, in code point order.

        The categories are collected to the driver because they determine column names.
        """
        primary_categories = adverts.select(
            *(F.col(slots[0]).alias(kind) for kind, slots in SLOTS.items())
        )
        rows = (
            primary_categories.unpivot([], list(SLOTS), "kind", "category")
            .distinct()
            .dropna()
            .collect()
        )
        return cls(
            **{
                kind: sorted(row.category for row in rows if row.kind == kind)
                for kind in SLOTS
            }
        )

    @classmethod
    def of_terms(cls, terms: Iterable[str]) -> "Vocabulary":
        """Build a vocabulary from the categories in a model's terms, preserving their order."""
        parts = [term.partition(":") for term in terms]
        return cls(
            **{
                kind: [category for prefix, _, category in parts if prefix == kind]
                for kind in SLOTS
            }
        )

    def of_kind(self, kind: str) -> list[Dummy]:
        return [dummy for dummy in self.dummies if dummy.kind == kind]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, self.dummies, build_schema(kind=TEXT, category=TEXT, column=TEXT)
        )

    def flags(self, kind: str) -> Column:
        """Return a multi-hot array for ``kind``: 1 if a category is in any slot, else 0. Null for tombstones.

        The categories are a single literal, so neither the plan nor the generated code grows with their number.
        """
        categories = F.from_json(
            F.lit(json.dumps([dummy.category for dummy in self.of_kind(kind)])),
            "ARRAY<STRING>",
        )
        indicators = F.transform(
            categories,
            lambda category: to_indicator(category.isin(*map(F.col, SLOTS[kind]))),
        )
        return F.when(F.isnotnull("jobtitle"), indicators)

    def with_flag_lists(self, adverts: DataFrame) -> DataFrame:
        """Add the array columns ``role_flags`` and ``industry_flags``."""
        return adverts.withColumns(
            {name: self.flags(kind) for kind, name in FLAG_LISTS.items()}
        )

    @property
    def columns(self) -> list[str]:
        return [dummy.column for dummy in self.dummies]

    def all_flags(self) -> Column:
        """Concatenate the industry and role flags into one array, in the order of ``columns``."""
        return F.concat(self.flags("industry"), self.flags("role"))
