from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobpanel import execution
from jobpanel.execution import materialize, scratch_tables, write_and_read
from jobpanel.llm import bpe, queries
from jobpanel.llm.frames import stored
from tests.llm import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import read_rows

CONFLICTING_COLUMN_NAMES = (
    "lang_pred",
    "lang_score",
    "key",
    "row",
    "contaminated",
    "leaks",
    "masked_text",
    "token_ids",
    "a.b",
)


@pytest.fixture(scope="module")
def steps(spark, sample_dir):
    """Return the input (the sample plus edge-case rows and extra columns), followed by each stage's output."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    english_texts = [row["text"] for row in sample.to_pylist() if row["lang"] == "en"]
    long_text = " ".join(
        reversed([word for word in " ".join(english_texts).split() if word.isalpha()])
    )
    edge_cases = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "漢字 漢字"},
        {"text": long_text},
    ]
    input_table = pa.concat_tables(
        [sample, sample[:20], pa.Table.from_pylist(edge_cases, sample.schema)]
    )
    results = [
        spark.createDataFrame(input_table).withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        )
    ]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(stored(stage(spark, results[-1], sample_dir)))
    return results


def collect_texts(docs):
    return [(row["doc_id"], row["text"]) for row in collect_rows(docs)]


def test_all_stages_except_last_preserve_columns(steps):
    for docs in steps[1:-1]:
        assert docs.dtypes == steps[0].dtypes
        assert {
            row[name] for row in collect_rows(docs) for name in CONFLICTING_COLUMN_NAMES
        } == {"mine"}


def test_language_filter_drops_only_unknown_languages(steps):
    dropped_ids = {doc_id for doc_id, _ in collect_texts(steps[0])} - {
        doc_id for doc_id, _ in collect_texts(steps[1])
    }
    assert (
        {-1, -2, -3} <= dropped_ids
        and None not in dropped_ids
        and len(dropped_ids) < 10
    )


def test_language_filter_drops_unlabelled_languages(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir).withColumn("truth", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("lang") == "en", "en"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
    input_counts, filtered_counts = (
        dict(df.groupBy("truth").count().collect()) for df in (docs, filtered_df)
    )
    assert (
        len(input_counts) == 4 and filtered_counts.pop("en") > 0.99 * input_counts["en"]
    )
    assert all(n < 0.05 * input_counts[lang] for lang, n in filtered_counts.items())


def test_language_filter_keeps_documents_mixing_labelled_languages(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_rows(sample_dir, "documents")
    ]
    english, spanish = (
        [row for row in rows if row[2] == lang and len(row[1]) > 900][:10]
        for lang in ("en", "es")
    )
    mixed_rows = [
        (-1, f"{en_row[1][:900]} {es_row[1][:700]}", None)
        for en_row, es_row in zip(english, spanish)
    ]
    other_rows = [row for row in rows if row not in english + spanish]
    docs = spark.createDataFrame(
        other_rows + mixed_rows, "doc_id BIGINT, text STRING, lang STRING"
    )
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, sample_dir)
        .where("doc_id < 0")
        .count()
        == 10
    )


def test_language_ties_are_dropped_and_null_text_has_no_tokens(spark, sample_dir):
    rows = [(1, "the same words", "a"), (2, "the same words", "b"), (3, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    assert corpus_pipeline.keep_known_languages(spark, docs, sample_dir).isEmpty()
    assert corpus_pipeline.tokenise(spark, docs, sample_dir).where(
        "doc_id = 3"
    ).collect() == [(3, 0, [], True)]


def test_deduplication_keeps_one_document_per_component(steps):
    components = brute_force.jaccard_components(collect_texts(steps[1]), 5, 80)
    assert_same_rows(
        steps[2].select("doc_id"),
        [{"doc_id": n} for n in {row["component_id"] for row in components}],
    )


def test_decontamination_drops_exactly_the_contaminated_documents(steps, sample_dir):
    items = [row["text"].upper() for row in read_rows(sample_dir, "benchmark")]
    clean_rows = [
        row
        for row in collect_rows(steps[2])
        if not any(item in row["text"].upper() for item in items)
    ]
    assert len(clean_rows) < steps[2].count()
    assert_same_rows(steps[3], clean_rows)


def test_masks_pii_and_leaves_clean_texts_unchanged(steps):
    before = dict(collect_texts(steps[3]))
    after = collect_rows(steps[4])
    changed = [row for row in after if row["text"] != before[row["doc_id"]]]
    assert len(after) == len(before) and not any(
        brute_force.find_base_pii_spans(row["text"]) for row in after
    )
    assert changed and all(row["n_chars"] == len(row["text"]) for row in changed)
    assert all(any(map(str.isdigit, before[row["doc_id"]])) for row in changed)


def test_tokens_decode_to_masked_texts(steps):
    decoded_df = bpe.decode(
        steps[5].where("lossless"), queries.load_multilingual_vocabulary()
    )
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "string(decoded) AS text"),
        steps[4].select("doc_id", "text"),
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "token_ids", "lossless"]
        and tokens_df.isEmpty()
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.mask_personal_data]
)
def test_sql_only_stages_avoid_python_udfs_and_preserve_edge_case_rows(
    spark, sample_dir, monkeypatch, stage
):
    executed_plans = []

    def record_plan(df, path):
        executed_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_and_read(df, path)

    rows = [(None, None, None), (1, "", 5), (1, "", 5)]
    docs = materialize(
        spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    )
    monkeypatch.setattr(execution, "write_and_read", record_plan)
    assert_same_rows(stored(stage(spark, docs, sample_dir)), docs)
    assert not any(
        node in "".join(executed_plans)
        for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian")
    )


def test_scratch_tables_context_cleans_up_only_its_own_tables(spark):
    def exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    existing_df = stored(spark.range(1))
    with scratch_tables():
        with scratch_tables():
            intermediate_df = stored(existing_df)
            result_df = stored(existing_df, keep=True)
        assert [exists(intermediate_df), exists(result_df)] == [False, True]
    assert [exists(existing_df), exists(result_df)] == [True, False]
