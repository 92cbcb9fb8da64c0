"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its output is materialized as
Parquet and passed to the next stage as ``docs``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the input columns, including any extra ones. No stage truncates text, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm import bpe
from jobpanel.llm.decontamination import find_contamination
from jobpanel.llm.frames import stored, text_bytes
from jobpanel.llm.jaccard_join import drop_near_duplicates
from jobpanel.llm.language_id import fit_languages, identify_languages
from jobpanel.llm.pii import find_personal_data
from jobpanel.llm.queries import (
    load_multilingual_vocabulary,
    read_documents,
    read_table,
)

# Keep a document only if its top language is more probable than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original row in a struct, so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the ``lang`` column, or that tie between two languages.

    A document's encoding cost in bits must be about as low as that of the labelled texts in its language (or
    languages, for mixed-language documents). Null texts and texts without letters are dropped. A null ``lang`` only
    excludes a row from training; if all labels are null, the result is empty. Duplicate rows are kept or dropped
    together.
    """
    identified_df = identify_languages(_packed(docs), fit_languages(docs))
    return identified_df.filter(
        F.col("lang_known") & (F.col("lang_score") > MIN_LANGUAGE_SCORE)
    ).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the smallest ID per group.

    Null IDs sort last. Null texts and texts without words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, including their duplicates. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _packed(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. Rows without PII, including null texts, are unchanged."""
    masked_row = F.col("row").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("pii_spans") > 0, masked_row).otherwise(F.col("row"))
    return find_personal_data(_packed(docs)).select(row.alias("row")).select("row.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return (doc_id, n_tokens, token_ids, lossless).

    ``lossless`` is true if the tokens decode back to the original text. Null and empty texts produce no tokens.
    """
    return bpe.encode_and_decode(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_bytes()).alias("lossless"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        with scratch_tables():
            docs = stored(stage(spark, docs, sf_dir), keep=True)
    return docs
