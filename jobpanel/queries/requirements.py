"""Text analysis of the requirements in board adverts."""

from pyspark.sql import DataFrame, SparkSession

from jobpanel.operators import keywords, skill_demand
from jobpanel.operators.board_history import HISTORY_KEY, latest_adverts
from jobpanel.operators.categories import with_categories
from jobpanel.plans.analyses import (
    read_board_rows,
    publish_skill_bundles,
    read_word_lists,
)
from jobpanel.plans.language import extend_lexicon
from jobpanel.queries.defaults import get_scratch_output_dir, clone_to_scratch_store
from jobpanel.schemas import BOARD_ARCHIVE, BOARD_SNAPSHOTS
from jobpanel.sources.store import Store


def _texts(store: Store) -> DataFrame:
    return read_board_rows(store).select(*HISTORY_KEY, "jobtitle", "requirements")


def normalize_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's requirements as a single normalised string."""
    texts = keywords.apply_per_text_version(
        _texts(Store(spark, data_dir)), keywords.with_clean_requirements
    )
    return texts.select(*HISTORY_KEY, "clean_requirements")


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each snapshot's requirements into content words and their bigrams."""
    store = Store(spark, data_dir)
    texts = keywords.apply_per_text_version(
        _texts(store), keywords.with_tokens, read_word_lists(store)
    )
    return texts.select(*HISTORY_KEY, "tokens", "pairs")


def advert_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's most frequent nouns and the bigrams containing them."""
    store = Store(spark, data_dir)
    texts = keywords.apply_per_text_version(
        _texts(store), keywords.with_keywords, read_word_lists(store)
    )
    return texts.select(*HISTORY_KEY, "nouns", "noun_pairs")


def skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the soft and hard skills required in each snapshot."""
    store = Store(spark, data_dir)
    texts = keywords.apply_per_text_version(
        _texts(store), keywords.with_skill_scores, read_word_lists(store)
    )
    return texts.select(*HISTORY_KEY, "soft_skills", "hard_skills")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requirement unigrams and bigrams across the board's history."""
    store = Store(spark, data_dir)
    return keywords.term_counts(read_board_rows(store), read_word_lists(store))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct requirement term with its POS tag, supporting evidence and the tagger's held-out score."""
    return extend_lexicon(spark, clone_to_scratch_store(spark, data_dir).root)


def skill_demand_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of adverts requiring each skill, by occupation."""
    store = Store(spark, data_dir)
    word_lists = read_word_lists(store)
    adverts = latest_adverts(store.read(BOARD_SNAPSHOTS), store.read(BOARD_ARCHIVE))
    return skill_demand.skill_demand_by_role(
        with_categories(adverts, word_lists, ["role"]), word_lists
    )


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of co-occurring skills for each occupation, with their support and lift."""
    return publish_skill_bundles(spark, data_dir, get_scratch_output_dir(spark))
