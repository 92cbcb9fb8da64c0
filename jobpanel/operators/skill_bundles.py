"""Frequent itemset mining for skills that co-occur in a role's adverts.

An advert with 30 skills has a billion subsets, so they are never enumerated. Instead, each iteration extends only the
frequent itemsets by one skill, in sorted order (Pei et al., 2001). Each itemset carries its adverts' remaining skills
as a suffix, and adverts with the same suffix are aggregated into one row with a count. MLlib's FP-growth would need
a separate run per role because each role has its own support threshold.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize, scratch_tables
from jobpanel.functions.text import LIST_SEPARATOR
from jobpanel.operators.profiles import union_reports
from jobpanel.operators.skew import salted_lookup_join

_ITEMSET_KEY = ["role", "role_adverts", "bundle"]


def _empty_itemsets(baskets: DataFrame) -> DataFrame:
    """Build seed rows (role, role_adverts, bundle, later, n): an empty bundle for ``n`` adverts with skills ``later``."""
    basket_counts = materialize(
        baskets.groupBy("role", F.sort_array("skills").alias("later")).agg(
            F.count("*").alias("n")
        )
    )
    role_totals = basket_counts.groupBy("role").agg(F.sum("n").alias("role_adverts"))
    with_totals = salted_lookup_join(
        basket_counts, role_totals, ["role"], spread_by=["later"], how="inner"
    )
    return with_totals.withColumn("bundle", F.array().cast("ARRAY<STRING>"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    exploded = itemsets.select(
        *_ITEMSET_KEY, "later", "n", F.posexplode("later").alias("place", "skill")
    )
    extended = exploded.withColumns(
        {
            "bundle": F.array_append("bundle", F.col("skill")),
            "later": F.expr("slice(later, place + 2, size(later))"),
        }
    )
    return extended.groupBy(*_ITEMSET_KEY, "later").agg(F.sum("n").alias("n"))


def _frequent_itemsets(baskets: DataFrame, is_frequent: Column) -> DataFrame:
    """Return all frequent itemsets, including singletons, with their support count ``n_adverts``."""
    itemsets, by_size = _empty_itemsets(baskets), []
    while True:
        candidates = materialize(_extend_itemsets(itemsets))
        by_size.append(
            materialize(
                candidates.groupBy(*_ITEMSET_KEY)
                .agg(F.sum("n").alias("n_adverts"))
                .filter(is_frequent)
            )
        )
        if by_size[-1].isEmpty():
            return union_reports(by_size)
        itemsets = salted_lookup_join(
            candidates.filter("size(later) > 0"),
            by_size[-1],
            _ITEMSET_KEY,
            spread_by=["later"],
            how="left_semi",
        )


@scratch_tables()
def skill_bundles(
    baskets: DataFrame, min_adverts: int = 2, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find sets of two or more skills that occur in at least ``min_adverts`` and ``min_share`` of a role's adverts.

    ``baskets`` has one row per advert and role, with its distinct ``skills``. A bundle's ``lift`` is its observed
    share of the role's adverts divided by the share expected if its skills occurred independently.
    """
    n_adverts = F.col("n_adverts")
    role_adverts = F.col("role_adverts")
    meets_min_share = (
        n_adverts * min_share.denominator >= role_adverts * min_share.numerator
    )
    frequent = _frequent_itemsets(baskets, (n_adverts >= min_adverts) & meets_min_share)
    shares = frequent.withColumn("share", n_adverts / role_adverts).withColumn(
        "skill", F.explode("bundle")
    )
    singletons = shares.filter("size(bundle) = 1").select(
        "role", "skill", F.col("share").alias("own_share")
    )
    bundles = (
        salted_lookup_join(
            shares.filter("size(bundle) > 1"),
            singletons,
            ["role", "skill"],
            spread_by=["bundle"],
            how="inner",
        )
        .groupBy(*_ITEMSET_KEY, "n_adverts", "share")
        .agg(F.product("own_share").alias("chance"))
        .select(
            "role",
            F.array_join("bundle", LIST_SEPARATOR).alias("bundle"),
            F.array_size("bundle").alias("n_skills"),
            *("n_adverts", "role_adverts", "share"),
            (F.col("share") / F.col("chance")).alias("lift"),
        )
    )
    return materialize(bundles, keep=True)
