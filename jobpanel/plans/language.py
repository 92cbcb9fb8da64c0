"""Jobs that extend the two lookup tables used by text analysis: translations and the lexicon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import split_into_batches, materialize, scratch_tables, spread
from jobpanel.operators import word_classes
from jobpanel.operators.profiles import union_reports
from jobpanel.operators.translations import translation_backlog
from jobpanel.operators.translators import (
    TRANSLATED,
    Translator,
    make_glossary_translator,
    with_completeness,
)
from jobpanel.plans.analyses import read_board_rows, read_word_lists
from jobpanel.schemas import (
    CLASSIFIED_SNAPSHOTS,
    GLOSSARY_TRANSLATIONS,
    PREDICTED_CLASSES,
    TAGGED_WORDS,
    TRANSLATIONS,
    WORD_LISTS,
)
from jobpanel.sources.store import Store


@scratch_tables()
def translate_backlog(
    spark: SparkSession,
    store_dir: str,
    waves: int = 1,
    translator: Translator | None = None,
) -> DataFrame:
    """Attempt each untranslated title and description once, store complete translations, and return all attempts.

    Each attempt has a ``translated_share`` and a ``status``. A text that still contains a foreign word is not stored
    and stays in the backlog for a later run. The backlog is split into ``waves`` batches, each committed separately,
    so rerunning an interrupted job resumes it. If no ``translator`` is given, a glossary is learned from the existing
    translations, excluding glossary-generated ones.
    """
    store = Store(spark, store_dir)
    store.ensure(GLOSSARY_TRANSLATIONS)
    translations = store.read(TRANSLATIONS)
    target_tables = [TRANSLATIONS]
    if translator is None:
        training_df = translations.join(
            store.read(GLOSSARY_TRANSLATIONS), TRANSLATIONS.columns, "left_anti"
        )
        translator = make_glossary_translator(training_df)
        target_tables = [TRANSLATIONS, GLOSSARY_TRANSLATIONS]
    backlog = translation_backlog(
        store.read(CLASSIFIED_SNAPSHOTS), translations
    ).select("text")
    attempts = []
    for batch in split_into_batches(backlog, "text", waves):
        attempts.append(
            materialize(with_completeness(translator(spread(batch))), keep=True)
        )
        for table in target_tables:
            store.append(table, attempts[-1].filter(F.col("status") == TRANSLATED))
        store.commit()
    return union_reports(attempts)


@scratch_tables()
def extend_lexicon(
    spark: SparkSession, store_dir: str, only_if_better: bool = False
) -> DataFrame:
    """Tag every distinct requirement word, add the predicted classes to the word lists, and return all tags.

    The tagger is trained on ``tagged_words`` and the lexicon, excluding its own earlier predictions. An eighth of the
    dictionary is held out and included in the result. ``model_accuracy`` is the accuracy on this holdout set, and
    ``baseline_accuracy`` is the accuracy of tagging every word as a noun. With ``only_if_better``, predictions are
    stored only if the model beats the baseline.
    """
    store = Store(spark, store_dir)
    for table in (TAGGED_WORDS, PREDICTED_CLASSES):
        store.ensure(table)
    word_lists = read_word_lists(store)
    dictionary = store.read(TAGGED_WORDS)
    labelled = word_classes.labelled_terms(word_lists.entries, dictionary)
    training_df = labelled.join(
        store.read(PREDICTED_CLASSES), PREDICTED_CLASSES.columns, "left_anti"
    )
    words = word_classes.requirement_words(read_board_rows(store), word_lists)
    words = materialize(
        words.unionByName(
            word_classes.held_out_words(dictionary), allowMissingColumns=True
        )
    )
    tagged = word_classes.with_accuracies(
        materialize(word_classes.tag_words(words, labelled, training_df), keep=True)
    )

    accepted = (
        tagged.filter("model_accuracy > baseline_accuracy")
        if only_if_better
        else tagged
    )
    predictions = accepted.filter(
        F.col("evidence") == word_classes.PREDICTED
    ).selectExpr("term", "word_class AS label")
    store.append(
        WORD_LISTS, word_classes.new_lexicon_entries(predictions, word_lists.entries)
    )
    store.append(PREDICTED_CLASSES, predictions)
    store.commit()
    return tagged
