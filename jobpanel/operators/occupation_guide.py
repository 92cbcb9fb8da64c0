"""Occupation summaries for job seekers: demand, competition, entry requirements, pay and skills."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import materialize
from jobpanel.functions.text import extract_number
from jobpanel.operators.board_features import with_flags, with_location
from jobpanel.operators.categories import ROLE_SLOTS, with_categories
from jobpanel.operators.keywords import with_skill_keywords
from jobpanel.operators.ranking import median_from_ranks, top_n_per_key, with_rank_range
from jobpanel.operators.word_lists import WordLists

ALL_LOCATIONS = "All"

_GROUP_KEY = ["role", "place"]
_SHARE_COLUMNS = {
    "entry_share": "career_entry",
    "degree_share": "min_bachelors",
    "english_share": "language_english",
}


def offered_pay(salary_col: str) -> Column:
    """Parse a leading amount such as ``3000 EGP``, or the midpoint of a range such as ``3000 to 5000 EGP``."""
    low, high = (
        extract_number(salary_col, r"\A([0-9]{1,9})(?: to ([0-9]{1,9}))? EGP", group)
        for group in (1, 2)
    )
    return (low + F.coalesce(high, low)) / 2


def occupation_guide(
    adverts: DataFrame, word_lists: WordLists, n_skills: int = 5
) -> DataFrame:
    """Summarise ``adverts`` (one row per advert) by role and location, with an all-locations rollup per role.

    An advert counts once for each of its distinct roles. Texts are processed once. The median is computed from a
    histogram and the top skills from counts, so a large occupation's adverts are never shuffled to a single task.
    """
    enriched = with_location(with_flags(with_categories(adverts, word_lists, ["role"])))
    with_skills = with_skill_keywords(enriched, word_lists)
    features = (
        word_lists.skills()
        .keep(with_skills, "skill_keywords", into="skills")
        .select(
            F.array_compact(F.array_distinct(F.array(*ROLE_SLOTS))).alias("roles"),
            offered_pay("salary").alias("pay"),
            *(
                "newlocation",
                "skills",
                "num_applicants",
                "num_vacancies",
                *_SHARE_COLUMNS.values(),
            ),
        )
    )
    locations = F.array("newlocation", F.lit(ALL_LOCATIONS))
    exploded = (
        materialize(features)
        .withColumn("role", F.explode("roles"))
        .withColumn("place", F.explode(locations))
    )

    has_counts = F.isnotnull("num_applicants") & F.isnotnull("num_vacancies")
    totals = (
        F.sum(F.when(has_counts, F.col(name).cast("double")))
        for name in ("num_applicants", "num_vacancies")
    )
    demand = exploded.groupBy(_GROUP_KEY).agg(
        F.count("*").alias("n_adverts"),
        *(
            F.avg(flag_col).alias(share_col)
            for share_col, flag_col in _SHARE_COLUMNS.items()
        ),
        F.try_divide(*totals).alias("applicants_per_vacancy"),
        F.count("pay").alias("n_with_pay"),
    )
    pay_histogram = (
        exploded.filter("pay IS NOT NULL")
        .groupBy(*_GROUP_KEY, "pay")
        .agg(F.count("*").alias("n"))
    )
    median_pay = (
        with_rank_range(pay_histogram, _GROUP_KEY, "pay")
        .groupBy(_GROUP_KEY)
        .agg(median_from_ranks("pay").alias("median_pay"))
    )
    skill_counts = (
        exploded.withColumn("skill", F.explode("skills"))
        .groupBy(*_GROUP_KEY, "skill")
        .count()
    )
    ranked_skills = top_n_per_key(
        skill_counts, _GROUP_KEY, [F.desc("count"), "skill"], n_skills
    ).groupBy(_GROUP_KEY)
    top_skills = ranked_skills.agg(
        F.sort_array(F.collect_list(F.struct("rank", "skill")))["skill"].alias(
            "top_skills"
        )
    )
    guide = demand.join(median_pay, _GROUP_KEY, "left").join(
        top_skills, _GROUP_KEY, "left"
    )
    return guide.withColumn("top_skills", F.coalesce("top_skills", F.array()))
