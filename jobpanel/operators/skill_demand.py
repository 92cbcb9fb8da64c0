"""Share of adverts that require each skill, by role for the job board and by sector for the classifieds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.functions.terms import build_bigrams
from jobpanel.functions.text import digest
from jobpanel.operators.categories import ROLE_SLOTS
from jobpanel.operators.classifieds import sector_vacancies
from jobpanel.operators.keywords import with_skill_keywords
from jobpanel.operators.ranking import last_per_key
from jobpanel.operators.translations import deduplicate_translations
from jobpanel.operators.word_lists import WordLists


def _skill_shares(
    adverts: DataFrame, word_lists: WordLists, group_col: str, total_col: str
) -> DataFrame:
    """Compute each skill's share of its group from rows of ``group_col``, distinct ``terms`` and ``n_adverts``.

    A null sentinel skill is appended to every row so the same aggregation also produces the group total.
    """
    with_skills = word_lists.skills().keep(adverts, "terms", into="skills")
    mentions = with_skills.selectExpr(
        group_col, "n_adverts", "explode(concat(skills, array(NULL))) AS skill"
    )
    counts = mentions.groupBy(group_col, "skill").agg(
        F.sum("n_adverts").alias("n_adverts")
    )
    return (
        counts.withColumn(
            total_col, F.max("n_adverts").over(Window.partitionBy(group_col))
        )
        .filter("skill IS NOT NULL")
        .withColumn("share", F.try_divide("n_adverts", total_col))
    )


def _terms_by_role(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    keywords = with_skill_keywords(adverts, word_lists).withColumnRenamed(
        "skill_keywords", "terms"
    )
    roles = F.array_compact(F.array_distinct(F.array(*ROLE_SLOTS)))
    return keywords.select(F.explode(roles).alias("role"), "terms")


def skills_by_role(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return one row per board advert and distinct role, with the ``skills`` found in the advert's keywords."""
    return (
        word_lists.skills()
        .keep(_terms_by_role(adverts, word_lists), "terms", into="skills")
        .drop("terms")
    )


def skill_demand_by_role(adverts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Count the board adverts whose keywords include each skill, by role.

    ``adverts`` has one row per advert, with its role slots. An advert is counted once for each distinct role.
    """
    by_role = _terms_by_role(adverts, word_lists).withColumn("n_adverts", F.lit(1))
    return _skill_shares(by_role, word_lists, "role", "role_adverts")


def skill_demand_by_sector(
    snapshots: DataFrame,
    index: DataFrame,
    translations: DataFrame,
    word_lists: WordLists,
) -> DataFrame:
    """Count the classified vacancies whose latest description mentions each skill in English, by sector.

    Untranslated adverts are excluded from both the skill counts and the sector totals. Each description is joined
    and tokenized once per sector, regardless of how many adverts share it.
    """
    descriptions = snapshots.filter("description IS NOT NULL").select(
        "uniqueadid",
        "postdate",
        "downloaddate",
        "employtype",
        digest("description").alias("text_key"),
    )
    latest = last_per_key(descriptions, ["uniqueadid"], ["downloaddate", "postdate"])
    text_counts = (
        sector_vacancies(latest, index)
        .groupBy("jobsector", "text_key")
        .agg(F.count("*").alias("n_adverts"))
    )
    translated = (
        text_counts.join(deduplicate_translations(translations), "text_key")
        .withColumn(
            "words", F.regexp_extract_all(F.lower("text_en"), F.lit("[a-z]+"), 0)
        )
        .withColumn("terms", F.array_union("words", build_bigrams("words")))
    )
    return _skill_shares(translated, word_lists, "jobsector", "sector_adverts")
