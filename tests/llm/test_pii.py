"""All names, addresses, numbers and keys in these tests are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from jobpanel.execution import materialize
from jobpanel.llm import queries
from jobpanel.llm.pii import (
    SpanModel,
    find_candidate_spans,
    find_personal_data,
    fit_span_model,
)
from jobpanel.llm.pii_labelers import GIVEN_NAMES
from jobpanel.llm.weak_supervision import (
    estimate_accuracies,
    fit_log_likelihood_ratios,
    fit_logistic,
    posterior,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    with_ids,
    table,
    words,
)
from tests.support.compare import collect_rows

SAMPLE_SECRET_KEY = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"


def collect_pii_rows(spark, texts, model=None):
    return collect_rows(
        find_personal_data(table(spark, with_ids(texts)), model).orderBy("doc_id")
    )


def get_base_spans(row):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["pii_spans"]
        if span["is_base"]
    ]


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.65, 0.6, 0.8])
    labels = rng.choice([-1, 1], 40_000)
    votes = (
        labels[:, None]
        * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.8)
    )
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)
    weighted_preds = posterior(votes, estimated) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(weighted_preds == (labels > 0))
        > np.mean(majority_preds == (labels > 0)) + 0.03
    )


def test_tied_vote_favors_more_accurate_labeler():
    probabilities = posterior(
        np.array([[1, -1], [-1, 1], [0, 0]]), np.array([0.9, 0.7])
    )
    assert (probabilities > 0.5).tolist() == [True, False, False]


def test_logistic_regression_fits_soft_labels():
    weights = fit_logistic(
        np.array([[0], [1]]), np.array([0.9, 0.2]), np.array([1e9, 1e6]), n_features=2
    )
    assert 1 / (1 + np.exp(-weights)) == pytest.approx([0.9, 0.2], abs=1e-4)


@pytest.mark.parametrize("share_of_positives", [0.001, 0.02, 0.3])
def test_uninformative_features_yield_low_log_likelihood_ratios(share_of_positives):
    rng = np.random.default_rng(0)
    features = rng.zipf(1.3, (8000, 6)) % 2000 + 2000 * np.arange(6)
    labels = rng.random(4000) < share_of_positives
    weights = fit_log_likelihood_ratios(
        features[:4000], labels.astype(int), np.zeros(4000, int), 12_000
    )
    assert np.mean(weights[features[4000:]].sum(axis=1) > 1) < 0.05


def test_sample_matches_reference_regexes(spark, sample_dir, sample_texts):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data(spark, sample_dir))
    }
    assert len(rows_by_id) == len(sample_texts)
    for doc_id, text in sample_texts:
        row, expected = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in brute_force.find_base_pii_spans(text)
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s.startswith(kind) for s in expected)
            for kind in brute_force.BASE_PATTERNS
        )
        assert set(expected) <= set(row["spans"].split(","))
        assert ("secret" in row["spans"]) == ('token = "' in text.lower())
        assert any(map(str.isdigit, text)) or not row["spans"]


def test_base_spans_match_reference_regexes_on_fuzzed_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"0129..  -+()@a_%\n😀é",
        "255",
        "256",
        "007",
        "1.2.3.",
        "4111 1111 1111 1111",
        "a@b.c",
        "+1 555 010 0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS * 2
    assert [get_base_spans(row) for row in collect_pii_rows(spark, texts)] == [
        brute_force.find_base_pii_spans(text) for text in texts
    ]


def test_labeler_votes_add_spans_without_false_positives(spark):
    masked_by_text = {
        "😀 write to ada@example.org or bob [at] example [dot] com": "😀 write to [EMAIL] or [EMAIL]",
        "Call me on (212) 555-0100, SSN 123-45-6789.": "Call me on [PHONE], SSN [NATIONAL_ID].",
        f'token = "{SAMPLE_SECRET_KEY}"': 'token = "[SECRET]"',
        "Ask Mary Quillon or Dr. Xanthe Orlo": "Ask [NAME] or Dr. [NAME]",
        "card 4111 1111 1111 1112 from 192.0.2.1": "card [CARD] from [IP]",
        "+30569309025904 twice": "[PHONE] twice",
        "+1 (212) 555-0100 4111111111111111 run together": "[PHONE] [CARD] run together",
        "password=hunter-two colour=crimson": "password=[SECRET] colour=crimson",
        "Patient Priya Sharma. Signed, John Fitzgerald Kennedy": "Patient [NAME]. Signed, [NAME]",
        "Mrs Okafor will call 020 7946 0958 with the password: hunter2xyz.": (
            "Mrs [NAME] will call [PHONE] with the password: [SECRET]."
        ),
    }
    non_pii = [
        f"commit {SAMPLE_SECRET_KEY}",
        "ISBN 978-3-16-148410-0",
        "the General Public License",
        "999.1.1.1",
        *EDGE_CASE_TEXTS,
    ]
    non_pii += [
        "key = sorted(items)",
        "primary key=customer_id",
        "token = next(tokens)",
        "call on 2017-12-31",
    ]
    non_pii += [
        "George Town",
        "Charles Bridge",
        "Paradise Lost",
        "4111111111111112",
        "9807915762804490",
    ]
    actual = collect_pii_rows(spark, [*masked_by_text, *masked_by_text, *non_pii])
    assert [row["masked_text"] for row in actual] == [
        *masked_by_text.values(),
        *masked_by_text.values(),
        *non_pii,
    ]
    assert get_base_spans(actual[5]) == [("phone", 0, 15), ("card", 1, 15)]


def generate_labelled_sentences(seed, count):
    """Yield (sentence, is_person) pairs, each with one capitalised bigram in a context no labeler matches."""
    rng = random.Random(seed)
    person_templates = [
        "we interviewed {} yesterday",
        "our nurse {} smiled",
        "ask {} whether it hurts",
        "hired {} as cook",
    ]
    other_templates = [
        "they drove through {} slowly",
        "read {} twice",
        "installed {} again",
        "shares of {} fell",
    ]
    for _ in range(count):
        is_person, (first, last, *filler) = rng.random() < 0.5, (
            f"q{word}" for word in words(rng, 4, 10**6)
        )
        first = (
            rng.choice(GIVEN_NAMES)
            if rng.random() < (0.35 if is_person else 0.04)
            else first.title()
        )
        sentence = rng.choice(
            person_templates if is_person else other_templates
        ).format(f"{first} {last.title()}")
        yield f" {sentence} ".join(filler), is_person


def test_classifier_outperforms_majority_vote_and_detects_unseen_names_on_held_out_data(
    spark,
):
    train_df = table(
        spark,
        with_ids(text for text, _ in generate_labelled_sentences(seed=1, count=3000)),
    )
    texts, labels = zip(*generate_labelled_sentences(seed=2, count=600))
    actual = collect_pii_rows(
        spark, texts, fit_span_model(materialize(find_candidate_spans(train_df)))
    )
    model_preds = np.array(["[NAME]" in row["masked_text"] for row in actual])
    votes = {
        row["key"]: row["votes"]
        for row in collect_rows(find_candidate_spans(table(spark, with_ids(texts))))
    }
    majority_preds = np.array(
        [
            sum(votes[hashlib.sha256(text.encode()).digest()[:16]].values()) > 0
            for text in texts
        ]
    )
    assert (
        np.mean(majority_preds == labels) < 0.7
        and np.mean(model_preds == labels) > 0.97
    )
    assert model_preds[np.array(labels) & ~majority_preds].mean() > 0.95


def test_base_spans_are_masked_regardless_of_model(spark):
    (row,) = collect_pii_rows(
        spark, ["version 192.0.2.1 by Mary Quillon"], SpanModel({}, [-9.0])
    )
    assert row["masked_text"] == "version [IP] by Mary Quillon"


def test_handles_long_repetitive_texts_and_many_spans(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "Ab " * 100_000 + "[at]",
    ]
    actual = collect_pii_rows(
        spark, [*long_texts, "x@y" + ".z" * 100_000, "é a@b.co " * 20_000]
    )
    assert [len(get_base_spans(row)) for row in actual] == [0, 0, 0, 0, 0, 1, 20_000]
    assert actual[-1]["masked_text"] == "é [EMAIL] " * 20_000


def test_empty_table(spark):
    assert collect_pii_rows(spark, []) == []


def test_preserves_extra_columns_with_null_ids(spark):
    assert_passes_columns_through(
        find_personal_data,
        table(spark, [(None, "a@b.co"), (None, "a@b.co"), (1, None)]),
    )
