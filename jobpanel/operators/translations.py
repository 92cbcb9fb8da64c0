"""Look up English titles and descriptions in the translation table and find untranslated texts.

Lookups require an exact text match. Observations are joined on text digests to avoid shuffling long descriptions as
join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.functions.text import digest
from jobpanel.operators.skew import salted_lookup_join, salts_for_hot_keys
from jobpanel.schemas import CLASSIFIED_SNAPSHOTS

TRANSLATED_COLUMNS = ("title", "description")


def deduplicate_translations(translations: DataFrame) -> DataFrame:
    """Return one ``text_en`` per ``text_key`` digest, taking the minimum so the result is deterministic."""
    non_null = translations.filter("text IS NOT NULL AND text_en IS NOT NULL")
    return non_null.groupBy(digest("text").alias("text_key")).agg(
        F.min("text_en").alias("text_en")
    )


def with_translations(snapshots: DataFrame, translations: DataFrame) -> DataFrame:
    """Add ``title_en`` and ``description_en``, and set ``textlanguage`` to ``EN`` where the description is translated.

    The joins are salted because boilerplate text and nulls from tombstones create hot keys.
    """
    deduplicated = deduplicate_translations(translations)
    join_keys = {name: f"_{name}_key" for name in TRANSLATED_COLUMNS}
    df = snapshots.withColumns({key: digest(name) for name, key in join_keys.items()})
    for (name, key), salts in zip(
        join_keys.items(),
        salts_for_hot_keys(df, *([key] for key in join_keys.values())),
    ):
        lookup = deduplicated.toDF(key, f"{name}_en")
        df = salted_lookup_join(
            df, lookup, [key], spread_by=CLASSIFIED_SNAPSHOTS.key, salts=salts
        )
    language = F.when(F.isnotnull("description_en"), "EN").when(
        F.isnotnull(join_keys["description"]), "AR"
    )
    return df.withColumn("textlanguage", language).drop(*join_keys.values())


def translation_backlog(snapshots: DataFrame, translations: DataFrame) -> DataFrame:
    """Return each distinct untranslated title or description with its occurrence counts and first-seen date."""
    occurrences = snapshots.selectExpr(
        "downloaddate", "stack(2, true, title, false, description) AS (is_title, text)"
    )
    texts = (
        occurrences.filter("text != ''")
        .groupBy("text")
        .agg(
            F.count_if("is_title").alias("n_titles"),
            F.count_if(~F.col("is_title")).alias("n_descriptions"),
            F.min("downloaddate").alias("first_seen"),
        )
    )
    return texts.join(
        translations.filter("text_en IS NOT NULL").select("text").distinct(),
        "text",
        "left_anti",
    )
