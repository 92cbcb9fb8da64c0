import math
import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobpanel.llm import queries
from jobpanel.llm.language_id import (
    CrossParser,
    fit_languages,
    identify_languages,
    count_phrases,
    build_suffix_automaton,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_passes_columns_through,
    with_ids,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows

LABELLED_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))
SYLLABLES = {
    "ka": ["ka", "ki", "ta", "tok"],
    "lu": ["lu", "lé", "mu", "na"],
    "ru": ["да", "но", "при", "ст"],
}


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 80, n), lang)
        for lang in SYLLABLES
        for n in range(1, 11)
    ]
    invalid_rows = [
        (None, generate_text("lu", 500), None),
        (0, None, "xx"),
        (0, "123 !", "yy"),
    ]
    return fit_languages(
        table(spark, [*rows, *rows[:3], *invalid_rows], LABELLED_SCHEMA)
    )


def count_greedy_phrases(text, reference):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=60), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_substring_search(reference, texts):
    parser = CrossParser(build_suffix_automaton(reference.encode()))
    assert count_phrases(pa.array(texts), [parser])[:, 0].tolist() == [
        count_greedy_phrases(t, reference) for t in texts
    ]


@pytest.mark.parametrize("segment_bytes", [1, 7, 2048])
def test_phrases_span_segment_boundaries(segment_bytes):
    reference = f"{generate_text('ka', 900)} {'ab' * 50}"
    texts = [
        reference,
        reference[3:] * 3,
        "ab" * 4000,
        "",
        generate_text("ka", 2000, seed=5),
        generate_text("ka", 1),
    ]
    assert len(reference) > 5000
    counts = count_phrases(
        pa.array(texts),
        [CrossParser(build_suffix_automaton(reference.encode()))],
        segment_bytes,
    )
    assert counts[:, 0].tolist() == [
        count_greedy_phrases(text, reference) for text in texts
    ]


def test_language_predictions_match_substring_search(spark, tmp_path):
    # When a language has only one short labelled text, that exact text becomes its reference.
    references = {lang: generate_text(lang, 14).encode() for lang in SYLLABLES}
    training_ids = (n for n in range(100) if zlib.crc32(str(n).encode()) % 4 != 2)
    rows = [
        (next(training_ids), reference.decode(), lang)
        for lang, reference in references.items()
    ]
    rows += [
        (100 + n, f"{generate_text(lang, 3**n, n)} {generate_text('lu', 2)}", None)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    table(spark, rows, LABELLED_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, _ in rows:
        data = text.encode()
        costs = {
            lang: count_greedy_phrases(data, ref) * math.log2(len(ref) + 256)
            for lang, ref in references.items()
        }
        bits = {lang: min(cost, 8 * len(data)) for lang, cost in costs.items()}
        best = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** ((bits[best] - lang_bits) / 8) for lang_bits in bits.values()
        )
        expected.append(
            {
                "doc_id": doc_id,
                "lang_pred": best,
                "score": score,
                "lang_entropy": bits[best] / len(data),
            }
        )
    assert_same_rows(
        queries.language_predictions(spark, str(tmp_path)).drop("held_out"), expected
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = collect_rows(queries.language_predictions(spark, sample_dir))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_edge_case_and_long_texts(spark, model):
    long_mixed_text = f"{generate_text('ka', 3000)} {generate_text('lu', 60_000)}"
    texts = [
        None,
        "",
        " 12 ?! 😀",
        generate_text("ru", 9).upper(),
        long_mixed_text,
        "漢字漢字",
        generate_text("ka", 9),
        generate_text("ka", 9),
    ]
    rows = collect_rows(
        identify_languages(table(spark, with_ids(texts)), model).orderBy("doc_id")
    )
    assert model.languages == ["ka", "lu", "ru"]
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "ru",
        "lu",
        "ka",
        "ka",
        "ka",
    ]
    assert [round(row["lang_score"], 2) for row in rows] == [0, 0, 0, 1, 1, 0.33, 1, 1]
    assert [row["lang_known"] for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
        True,
    ]


def test_mixed_text_is_known_only_if_all_languages_are_in_model(spark, model):
    unknown_text = generate_text("ka", 300).translate(str.maketrans("kt", "mn"))
    mixed_text = " ".join(
        generate_text(lang, 60, seed) for seed in range(20, 24) for lang in SYLLABLES
    )
    texts = [
        f"{generate_text('ka', 300)} {generate_text('lu', 300)}",
        mixed_text,
        f"{generate_text('ka', 100)} {unknown_text}",
        unknown_text,
    ]
    rows = collect_rows(
        identify_languages(table(spark, with_ids(texts)), model).orderBy("doc_id")
    )
    assert [row["lang_known"] for row in rows] == [True, True, False, False]


def test_language_ties_break_alphabetically(spark):
    duplicate_docs = table(
        spark,
        [(1, generate_text("ka", 50), "b"), (None, generate_text("ka", 50), "a")],
        LABELLED_SCHEMA,
    )
    rows = collect_rows(
        identify_languages(duplicate_docs, fit_languages(duplicate_docs))
    )
    assert [(row["lang_pred"], row["lang_score"]) for row in rows] == [("a", 0.5)] * 2


def test_model_size_is_bounded(spark):
    rows = [
        (n, generate_text(lang, 200, n), lang)
        for lang in ("ka", "lu")
        for n in range(100)
    ]
    small_model = fit_languages(
        table(spark, rows, LABELLED_SCHEMA), rows_per_language=20, model_bytes=3000
    )
    assert (
        small_model.reference_bytes == [1500, 1500]
        and sum(map(len, small_model.transitions)) < 3 * 3000
    )


def test_empty_tables(spark, model):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "kaki")]), empty_model).first()[
            "lang_pred"
        ]
        == "und"
    )
    assert collect_rows(identify_languages(table(spark, []), model)) == []


def test_extra_columns(spark, model):
    assert_passes_columns_through(
        lambda docs: identify_languages(docs, model),
        table(spark, [(1, "kaki"), (2, None)]),
    )
