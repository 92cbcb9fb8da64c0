"""Tests for benchmark decontamination. All questions and instructions here are synthetic."""

import random

import pyarrow as pa
import pytest

from jobpanel.llm import decontamination, queries
from jobpanel.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    with_ids,
    spy_on_row_counts,
    table,
    words,
)
from tests.support.compare import collect_rows
from tests.support.tables import read_rows

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and then meets {3} on the way home. If {4} keeps going for another {5} {6}, "
    "how far has {7} walked in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tomas", 3, "miles", "Ida", "Tomas", 4, "miles", "Tomas"
)
SHORT_ITEM = "why is the große sky blue"
NUMERIC_ITEM = "1 1 2 3 5 8 13 21 34 55"
BENCHMARK = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (None, SHORT_ITEM),
    (2, NUMERIC_ITEM),
    (3, "too short"),
    (4, None),
]


def collect_leaks(spark, texts, benchmark=BENCHMARK):
    result_df = find_contamination(
        table(spark, with_ids(texts)), table(spark, benchmark, ITEM_SCHEMA)
    )
    rows = collect_rows(result_df.orderBy("doc_id"))
    assert all(row["contaminated"] == bool(row["leaks"]) for row in rows)
    return [
        [(leak["item_id"], leak["reparameterised"]) for leak in row["leaks"]]
        for row in rows
    ]


def test_sample_matches_substring_search(spark, sample_dir, sample_texts):
    items = read_rows(sample_dir, "benchmark")
    expected = {
        doc_id: ",".join(
            str(item["item_id"])
            for item in items
            if item["text"].upper() in text.upper()
        )
        for doc_id, text in sample_texts
    }
    actual = collect_rows(queries.benchmark_leaks(spark, sample_dir))
    assert any(expected.values())
    assert {row["doc_id"]: row["items"] for row in actual} == expected
    assert all(
        row["contaminated"] == (row["most_matched_words"] > 0) == bool(row["items"])
        for row in actual
    )


@pytest.mark.parametrize("most_broadcast", [decontamination.MOST_BROADCAST_WINDOWS, 0])
def test_slot_substitutions_must_be_consistent(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST_WINDOWS", most_broadcast)
    texts = [
        ORIGINAL_QUESTION,
        QUESTION_TEMPLATE.format(
            "Noor", "1,200.5", "km", "Pavel", "Noor", 17, "km", "Noor"
        ),
        QUESTION_TEMPLATE.format("Noor", 5, "km", "Pavel", "Pavel", 6, "hours", "Wei"),
    ]
    assert collect_leaks(spark, texts) == [[(7, False)], [(7, True)], []]


def test_detects_copied_passage_with_one_inconsistent_slot(spark):
    inconsistent_text = QUESTION_TEMPLATE.format(
        "Tomas", 3, "miles", "Ida", "Tomas", 4, "miles", "Ida"
    )
    assert collect_leaks(spark, [inconsistent_text]) == [[(7, False)]]


def test_detects_substituted_number_words_and_pronouns(spark):
    template = "{0} gives {1} friend {2} pears, so {3} has {4} left with {5}. How many did {3} have at first?"
    original = template.format("Ida", "her", "three", "she", "twelve", "her")
    texts = [
        template.format("Pavel", "his", 7, "he", "forty", "him"),
        template.format("Pavel", "a", "some", "nobody", "any", "us"),
    ]
    assert collect_leaks(spark, texts, [(1, original)]) == [[(1, True)], []]


def test_matching_ignores_case_punctuation_and_position(spark):
    filler = " ".join(words(random.Random(1), 100_000))
    excerpt = " ".join(ORIGINAL_QUESTION.split()[10:25])
    texts = [
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.title(),
        ORIGINAL_QUESTION.replace(" ", " |\n"),
        excerpt,
    ]
    assert (
        collect_leaks(
            spark, [*texts, f"{filler} {ORIGINAL_QUESTION}", ORIGINAL_QUESTION * 3]
        )
        == [[(7, False)]] * 7
    )


def test_short_and_numeric_only_items(spark):
    texts = [
        f"So {SHORT_ITEM.upper()}?",
        "why is the große sky",
        "too short",
        NUMERIC_ITEM,
        "9 8 7 6 5 4 3 2 1 0",
        ORIGINAL_QUESTION[:48],
    ]
    assert collect_leaks(spark, texts) == [
        [(None, False)],
        [],
        [(3, False)],
        [(2, False)],
        [],
        [],
    ]


def test_matching_allows_arbitrary_numbers_plurals_and_multiword_names(spark):
    pens = "{0} buys {1} red pens and {2} blue {3} at the shop. How many pens does {4} have now?"
    trip = "{0} km in {1} and then {2} km in {3}"
    benchmark = [
        (1, pens.format("Anna", 3, 3, "pens", "Anna")),
        (2, trip.format(120, "2 hours", 80, "1 hour")),
    ]
    texts = [
        pens.format("Maya", 4, 7, "pens", "Maya"),
        pens.format("Mary Ann", "twenty-five", "one", "pen", "Mary Ann"),
        pens.format("Question Jean-Luc Picard", "3 hundred", 2.5, "pens", "Picard"),
        trip.format(90, "3 hours", 90, "2 hours"),
    ]
    assert collect_leaks(spark, texts, benchmark) == [[(1, True)]] * 3 + [[(2, True)]]


def test_detects_items_of_any_length_and_script(spark):
    chinese_template = "小明有{}个苹果，他给了小红{}个，请问他还剩下多少个苹果？"
    benchmark = [
        (1, "Who wrote Paradise Lost?"),
        (2, chinese_template.format("十二", 3)),
        (3, "Photosynthesis"),
        (4, "?!"),
    ]
    texts = [
        *("Quiz Who wrote Paradise Lost Answer Milton", "Who wrote Hamlet?"),
        *(
            f"练习{chinese_template.format('十二', 3)}答案",
            chinese_template.format(25, "七"),
            "小明有十二个问题",
        ),
        *("On PHOTOSYNTHESIS.", "?!"),
    ]
    assert collect_leaks(spark, texts, benchmark) == [
        [(1, False)],
        [],
        [(2, False)],
        [(2, True)],
        [],
        [(3, False)],
        [],
    ]


def test_random_slot_substitutions_match_brute_force(spark):
    rng = random.Random(7)
    values = {
        "name": ["Ida", "Omar", "Mary Ann", "Wei", "Noor El Din", "Pavel"],
        "unit": ["mile", "km", "hours", "kg", "dollars", "weeks"],
        "number": ["3", "3", "12.5", "seven", "forty two", "1,000"],
    }

    def fill_slots(template, noise=0.0):
        bindings = {
            (kind, n): value
            for kind, pool in values.items()
            for n, value in enumerate(rng.sample(pool, 3))
        }
        parts = (
            (
                rng.choice(values[part[0]])
                if part in bindings and rng.random() < noise
                else part
            )
            for part in template
        )
        return " ".join(bindings.get(part, part) for part in parts)

    def generate_clause():
        return [
            *(f"x{word}x" for word in words(rng, rng.randrange(1, 5))),
            (rng.choice([*values]), rng.randrange(3)),
        ]

    templates = [
        [part for _ in range(rng.randrange(3, 10)) for part in generate_clause()]
        for _ in range(25)
    ]
    benchmark = with_ids(map(fill_slots, templates))
    suffixes = (
        template[rng.choice([0, 0, 3, 9]) :]
        for template in rng.choices(templates, k=300)
    )
    texts = [
        f"xbefore {fill_slots(suffix, rng.choice([0, 0.4]))} xafter"
        for suffix in suffixes
    ] + [text for _, text in benchmark]
    expected = [
        [
            item_id
            for item_id, item in benchmark
            if brute_force.contains_benchmark_item(text, item)
        ]
        for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < 280
    assert [
        [item_id for item_id, _ in leaks]
        for leaks in collect_leaks(spark, texts, benchmark)
    ] == expected


@pytest.mark.parametrize("alike", [False, True], ids=["own questions", "one template"])
def test_shared_instruction_causes_no_false_positives_or_row_explosion(
    spark, monkeypatch, alike
):
    rng = random.Random(8)
    seed_counts = spy_on_row_counts(monkeypatch, decontamination, "_seeds")
    instruction = "Read the next question with care and then write down only the final answer without any more text:"
    questions = [
        f"what is {n} plus {n % 7}" if alike else " ".join(words(rng, 12, 3000))
        for n in range(2000)
    ]
    texts = [f"{instruction} {' '.join(words(rng, 12, 3000))}" for _ in range(2000)]
    texts[5] = f"Some words first. {instruction} {questions[0]}"
    leaks = collect_leaks(
        spark, texts, with_ids(f"{instruction} {question}" for question in questions)
    )
    assert {n: doc_leaks for n, doc_leaks in enumerate(leaks) if doc_leaks} == {
        5: [(0, False)]
    } and seed_counts[0] < 2000


def test_edge_case_and_duplicate_rows(spark):
    docs = table(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, ORIGINAL_QUESTION, ORIGINAL_QUESTION]
        ],
    )
    rows = collect_rows(find_contamination(docs, table(spark, BENCHMARK, ITEM_SCHEMA)))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        row["contaminated"] == (row["text"] == ORIGINAL_QUESTION) for row in rows
    )


def test_empty_tables(spark):
    assert collect_leaks(spark, []) == []
    assert not find_contamination(
        table(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], ITEM_SCHEMA)
    ).first()["contaminated"]


def test_extra_columns(spark):
    benchmark = table(spark, BENCHMARK, ITEM_SCHEMA).selectExpr(
        "*", "1 AS words", "2 AS hash"
    )
    docs = table(spark, with_ids([ORIGINAL_QUESTION, None]))
    assert_passes_columns_through(lambda df: find_contamination(df, benchmark), docs)
