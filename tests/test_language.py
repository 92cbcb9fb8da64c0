"""Tests for backlog translation and part-of-speech tagging, using held-out and synthetic data."""

import hashlib
import re
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from jobpanel.operators.translations import translation_backlog
from jobpanel.operators.translators import (
    make_glossary_translator,
    make_service_translator,
)
from jobpanel.operators.word_classes import labelled_terms, tag_words
from jobpanel.plans.language import extend_lexicon, translate_backlog
from jobpanel.queries import classifieds, requirements
from jobpanel.queries.sql import duckdb_statements
from jobpanel.schemas import (
    CLASSIFIED_SNAPSHOTS,
    TAGGED_WORDS,
    TRANSLATIONS,
    WORD_LISTS,
)
from jobpanel.sources.store import Store
from tests.support.stops import stopped_before_record
from tests.support.tables import entries, create_df, read_rows, run_duckdb, write_tables

DAY = date(2017, 12, 1)
ARABIC_LETTER = re.compile("[ء-ي]")


def make_adverts_with_bodies(*bodies):
    date_fields = {"postdate": DAY, "downloaddate": DAY}
    return [
        date_fields | {"uniqueadid": hash(body), "description": body} for body in bodies
    ]


def tag_with_lexicon(spark, lexicon, words, dictionary=()):
    labelled_df = labelled_terms(
        create_df(spark, WORD_LISTS, lexicon),
        create_df(spark, TAGGED_WORDS, dictionary),
    )
    terms_df = spark.createDataFrame(
        [(word, None) for word in words], "term STRING, labels ARRAY<STRING>"
    )
    return tag_words(terms_df, labelled_df, labelled_df).drop("labels").collect()


def get_expected_backlog(data_dir):
    return sorted(
        run_duckdb(data_dir, duckdb_statements()["translation_backlog"])[
            "text"
        ].to_pylist()
    )


def test_attempts_each_text_once_and_stores_only_complete_translations(
    spark, data_dir, tmp_path
):
    initial_store = Store(spark, data_dir).clone(str(tmp_path))
    attempts = translate_backlog(spark, initial_store.root).collect()
    assert sorted(row.text for row in attempts) == get_expected_backlog(data_dir)
    added_rows = (
        Store(spark, initial_store.root)
        .read_added(TRANSLATIONS, since=initial_store)
        .collect()
    )
    assert sorted(added_rows) == sorted(
        row[:2] for row in attempts if row.status == "translated"
    )
    assert all(
        row.text_en and not ARABIC_LETTER.search(row.text_en) for row in added_rows
    )


def test_arabic_text_stays_in_backlog_without_glossary(spark, tmp_path):
    store_dir = write_tables(
        tmp_path,
        classified_snapshots=make_adverts_with_bodies("مطلوب سائق for Excel 2016"),
    )
    assert [row[2:] for row in translate_backlog(spark, store_dir).collect()] == [
        (0.5, "incomplete")
    ]
    assert classifieds.translation_backlog(spark, store_dir).count() == 1
    assert classifieds.apply_translations(spark, store_dir).first().textlanguage == "AR"


def test_glossary_is_not_trained_on_its_own_output(spark, tmp_path):
    seed_translations = [{"text": "سائق.", "text_en": "cook."}]
    adverts = make_adverts_with_bodies(*(f"سائق {number}" for number in range(5)))
    store_dir = write_tables(
        tmp_path, classified_snapshots=adverts, translations=seed_translations
    )
    assert (
        translate_backlog(spark, store_dir).filter("text_en LIKE 'cook _'").count() == 5
    )

    store = Store(spark, store_dir)
    corrections = [
        {"text": f"سائق{mark}", "text_en": f"courier{mark}"} for mark in "!?"
    ]
    store.append(TRANSLATIONS, create_df(spark, TRANSLATIONS, corrections))
    store.append(
        CLASSIFIED_SNAPSHOTS,
        create_df(spark, CLASSIFIED_SNAPSHOTS, make_adverts_with_bodies("سائق 9")),
    )
    store.commit()
    assert [row.text_en for row in translate_backlog(spark, store_dir).collect()] == [
        "courier 9"
    ]


def test_glossary_translates_held_out_texts(spark, sample_dir):
    translations_df = Store(spark, sample_dir).read(TRANSLATIONS).dropna()
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    held_out_df = translations_df.filter(
        is_held_out & F.col("text").rlike(r"\p{IsArabic}")
    )
    translate = make_glossary_translator(translations_df.filter(~is_held_out))
    predictions = dict(
        translate(held_out_df.select("text").distinct())
        .select("text", "text_en")
        .collect()
    )
    word_pairs = [
        pair
        for text, english in held_out_df.collect()
        for pair in zip(english.split(), predictions[text].split())
    ]
    assert len(word_pairs) > 1000
    assert sum(expected == actual for expected, actual in word_pairs) > 0.9 * len(
        word_pairs
    )


def test_glossary_preserves_formatting_digits_and_unknown_words(spark):
    translation_pairs = [
        ("سائق جديد", "new cook"),
        ("سائق ماهر", "courier skilled"),
        ("مطلوب سائق", "wanted courier"),
        ("جديد", ""),
    ]
    translate = make_glossary_translator(
        spark.createDataFrame(translation_pairs, TRANSLATIONS.schema)
    )
    texts_df = spark.createDataFrame([(" مطلوب سائق,>٣ غريب 😀",)], "text STRING")
    assert translate(texts_df).first().text_en == " wanted courier,>٣ غريب 😀"


def test_interrupted_translation_resumes_and_failed_texts_stay_in_backlog(
    spark, awkward_dir, tmp_path
):
    initial_store = Store(spark, awkward_dir).clone(str(tmp_path))
    stub_translator = make_service_translator(
        lambda texts: [None if "7" in text else ascii(text) for text in texts],
        batch_size=7,
    )
    with stopped_before_record("_commits", skip=1):
        translate_backlog(
            spark, initial_store.root, waves=3, translator=stub_translator
        )
    n_resumed = (
        translate_backlog(spark, initial_store.root, translator=stub_translator)
        .filter("status != 'failed'")
        .count()
    )

    store = Store(spark, initial_store.root)
    backlog = get_expected_backlog(awkward_dir)
    added_rows = sorted(store.read_added(TRANSLATIONS, since=initial_store).collect())
    assert added_rows == [(text, ascii(text)) for text in backlog if "7" not in text]
    assert 0 < n_resumed < len(added_rows)
    remaining_df = translation_backlog(
        store.read(CLASSIFIED_SNAPSHOTS), store.read(TRANSLATIONS)
    )
    assert sorted(row.text for row in remaining_df.collect()) == [
        text for text in backlog if "7" in text
    ]


def test_every_requirement_word_is_tagged_once(spark, data_dir):
    term_counts = run_duckdb(data_dir, duckdb_statements()["term_counts"]).to_pylist()
    tagged_rows = requirements.tag_vocabulary(spark, data_dir).collect()
    word_counts = [
        (row["term"], row["n"]) for row in term_counts if row["kind"] == "word"
    ]
    assert sorted(
        (row.term, row.n) for row in tagged_rows if row.evidence != "held_out"
    ) == sorted(word_counts)
    assert all(row.word_class for row in tagged_rows)


def test_held_out_words_are_tagged_by_suffix(spark):
    words_by_label = {
        "NN": "education station relation motivation payment treatment movement equipment quality safety ability city",
        "NNS": "clients reports projects targets systems teams firms claims",
        "VBG": "selling writing reading planning cooking testing coding hiring",
        "RB": "quickly fluently weekly clearly highly mostly closely fully",
        "JJ": "reliable capable suitable adaptable creative active positive effective",
        "VBN": "certified skilled trained related motivated organized detailed qualified",
    }
    lexicon = [
        ("pos", word, label)
        for label, words in words_by_label.items()
        for word in words.split()
    ]
    held_out = {word: label for _, word, label in lexicon[3::4]}
    tagged_rows = tag_with_lexicon(
        spark,
        entries(*(entry for entry in lexicon if entry[1] not in held_out)),
        held_out,
    )
    assert sum(
        row.word_class == held_out[row.term] for row in tagged_rows
    ) >= 0.9 * len(held_out)


def test_tag_precedence_is_lexicon_then_dictionary_then_model(spark):
    lexicon = entries(
        ("pos", "plan", "VB"),
        ("pos", "plan", "NN"),
        ("pos", "fast", "JJ"),
        ("pos", "newly!", None),
    )
    dictionary = [
        {"term": "fast", "label": "NN"},
        *({"term": f"{stem}ly", "label": "RB"} for stem in "abc"),
    ]
    assert sorted(
        tag_with_lexicon(
            spark, lexicon, ["plan", "Plan,", "newly!", "fast", "bly"], dictionary
        )
    ) == [
        ("Plan,", "NN", True, "predicted"),
        ("bly", "RB", False, "listed"),
        ("fast", "JJ", False, "listed"),
        ("newly!", "RB", False, "predicted"),
        ("plan", "NN", True, "listed"),
    ]
    assert tag_with_lexicon(spark, [], ["😀😀😀😀"]) == [
        ("😀😀😀😀", "NN", True, "predicted")
    ]


def test_tagger_held_out_accuracy_exceeds_90_percent(spark, sample_dir):
    labels_by_term = {}
    for row in read_rows(sample_dir, "tagged_words"):
        if row["label"] and hashlib.sha256(row["term"].encode()).hexdigest()[0] in "01":
            labels_by_term.setdefault(row["term"], set()).add(row["label"])
    held_out_rows = (
        requirements.tag_vocabulary(spark, sample_dir)
        .filter("evidence = 'held_out'")
        .collect()
    )
    assert sorted((row.term, row.n) for row in held_out_rows) == sorted(
        (term, 0) for term in labels_by_term
    )
    n_correct = sum(row.word_class in labels_by_term[row.term] for row in held_out_rows)
    assert held_out_rows[0].model_accuracy == n_correct / len(labels_by_term) > 0.9
    assert held_out_rows[0].baseline_accuracy == sum(
        "NN" in labels for labels in labels_by_term.values()
    ) / len(labels_by_term)


def write_synthetic_tagger_data(folder, label_fn):
    """Write one advert, a one-word lexicon and a synthetic dictionary labelled by ``label_fn(stem, suffix)``."""
    advert = {
        "uniqueid": 1,
        "postdate": DAY,
        "downloaddate": DAY,
        "jobtitle": "Cook",
        "requirements": ["team pastry"],
    }
    word_parts = enumerate(
        product(map("".join, product("bcdfg", "aeiou")), ["try", "ly"])
    )
    dictionary = [
        {"entry_id": n, "term": stem + suffix, "label": label_fn(stem, suffix)}
        for n, (stem, suffix) in word_parts
    ]
    lexicon = entries(("pos", "team", "NN"))
    return write_tables(
        folder, board_snapshots=[advert], word_lists=lexicon, tagged_words=dictionary
    )


def test_extend_lexicon_adds_keywords_and_is_idempotent(spark, tmp_path):
    store_dir = write_synthetic_tagger_data(
        tmp_path, lambda stem, suffix: "NN" if suffix == "try" else "RB"
    )
    assert requirements.advert_keywords(spark, store_dir).first().nouns == ["team"]
    for evidence in ("predicted", "listed"):
        assert (
            extend_lexicon(spark, store_dir).filter("term = 'pastry'").first().evidence
            == evidence
        )
    assert requirements.advert_keywords(spark, store_dir).first().nouns == [
        "team",
        "pastry",
    ]
    stored_rows = Store(spark, store_dir).read(WORD_LISTS).collect()
    assert sorted(stored_rows) == [(0, "pos", "team", "NN"), (1, "pos", "pastry", "NN")]


def test_only_if_better_skips_write_unless_model_beats_baseline(spark, tmp_path):
    store_dir = write_synthetic_tagger_data(
        tmp_path, lambda stem, suffix: "JJ" if stem[0] == "b" else "NN"
    )
    prediction = (
        extend_lexicon(spark, store_dir, only_if_better=True)
        .filter("term = 'pastry'")
        .first()
    )
    assert prediction.model_accuracy <= prediction.baseline_accuracy
    assert Store(spark, store_dir).read(WORD_LISTS).count() == 1
