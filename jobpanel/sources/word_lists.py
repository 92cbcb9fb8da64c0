"""Sources for the ``word_lists`` table: category mapping files and default seed data."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import create_small_dataframe
from jobpanel.operators.ranking import with_global_row_number
from jobpanel.schemas import TEXT, WORD_LISTS, build_schema
from jobpanel.sources.csv_files import (
    CSV_DIALECT_OPTIONS,
    LINE_ORDER_COLUMNS,
    with_line_order,
)

# Unigrams and bigrams classified as soft or hard skills.
SOFT_SKILLS = (
    "communication",
    "interpersonal",
    "leadership",
    "negotiation",
    "presentation",
    "team",
    "attention detail",
    "problem solving",
    "time management",
    "work pressure",
)
HARD_SKILLS = (
    "computer",
    "degree",
    "engineering",
    "excel",
    "experience",
    "knowledge",
    "language",
    "science",
    "software",
    "microsoft office",
)

# Words that appear in nearly every advert and so do not help distinguish occupations.
DOMAIN_STOP_WORDS = """
    ability able attention background candidate command degree excellent experience familiar field good
    including knowledge least minimum must plus preferred presentable related relevant required skill skills
    solid strong time understanding user using work working year years
""".split()


def build_default_word_lists(spark: SparkSession) -> DataFrame:
    """Build the seed entries for a new store: stop words, skills, and the skill tokens tagged as nouns."""
    skill_words = sorted(
        {word for skill in SOFT_SKILLS + HARD_SKILLS for word in skill.split()}
    )
    word_lists = [
        ("stop", "english", StopWordsRemover.loadDefaultStopWords("english")),
        ("stop", "domain", DOMAIN_STOP_WORDS),
        ("skill", "soft", SOFT_SKILLS),
        ("skill", "hard", HARD_SKILLS),
        ("pos", "NN", skill_words),
    ]
    entries = [
        (kind, term, label) for kind, label, terms in word_lists for term in terms
    ]
    return create_small_dataframe(
        spark,
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
        WORD_LISTS.schema,
    )


def read_mapping_csv(
    spark: SparkSession, path: str, kind: str, first_entry_id: int = 0
) -> DataFrame:
    """Read a headerless CSV file of (site label, category) pairs as ``role`` or ``industry`` entries.

    Entry IDs follow line order, so the last occurrence of a duplicate site label takes precedence.
    """
    raw_df = (
        spark.read.schema(build_schema(term=TEXT, label=TEXT))
        .options(**CSV_DIALECT_OPTIONS)
        .csv(path, multiLine=True)
    )
    entries_df = with_global_row_number(
        with_line_order(raw_df).dropna(subset="term"),
        LINE_ORDER_COLUMNS,
        "entry_id",
        first_entry_id,
    )
    return entries_df.withColumn("kind", F.lit(kind)).select(*WORD_LISTS.columns)
