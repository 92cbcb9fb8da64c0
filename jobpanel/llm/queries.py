"""Queries that run each corpus operator on a directory of ``<table>.parquet``, replacing long outputs with digests."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpanel.execution import new_scratch_path
from jobpanel.llm import bpe, warc
from jobpanel.llm.collocations import mine_collocations
from jobpanel.llm.decontamination import find_contamination
from jobpanel.llm.embedding_dedup import embedding_components
from jobpanel.llm.encoders import TokenizerFile
from jobpanel.llm.jaccard_join import jaccard_components
from jobpanel.llm.language_id import fit_languages, identify_languages
from jobpanel.llm.pii import find_personal_data
from jobpanel.llm.quality import fit_quality, score_quality
from jobpanel.llm.substring_dedup import remove_repeated_passages
from jobpanel.llm.suffix_dedup import remove_repeated_strings
from jobpanel.llm.token_alignment import align_tokens
from jobpanel.llm.token_counts import count_tokens

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if its files have too few row groups to keep the cores busy."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(docs.inputFiles()) < cores
        and 2 * docs.select(F.spark_partition_id()).distinct().count() <= cores
    )
    return docs.repartition(cores) if needs_repartition else docs


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(get_tokenizer_path(RANK_FILE, tokenizer_dir))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_entropy",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    components = jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        *("doc_id", "contaminated"),
        F.size("leaks").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("ARRAY<STRING>"), ",").alias("items"),
        F.zeroifnull(F.array_max("leaks.matched_words")).alias("most_matched_words"),
        F.array_contains("leaks.reparameterised", True).alias("reparameterised"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity threshold of 0.95."""
    components = embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word sequences that also occur in an earlier document."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on 80% of the labels. Scores of at least 0.3 count as good."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    weights = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    score = F.col("quality_score")
    return score_quality(docs, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into tokens and decode it again."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), load_multilingual_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("ARRAY<STRING>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_strings(
        read_documents(spark, data_dir), min_length=200
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read every record back via the indexes."""
    archive_dir = new_scratch_path(spark, "archives")
    streamed = warc.write_archives(
        read_table(spark, data_dir, "pages"),
        f"{archive_dir}/streamed",
        datetime.now(UTC),
    )
    records = warc.read_records(
        warc.read_index(warc.normalise_archives(streamed, f"{archive_dir}/seekable"))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts of the high-confidence matches by kind."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("pii_spans", lambda span: span.is_base)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        TokenizerFile.read(get_tokenizer_path(BYTE_LEVEL_FILE)),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most cohesive phrases per language, among those of 2 to 5 words occurring at least 100 times."""
    phrases = mine_collocations(
        read_documents(spark, data_dir), min_count=100, max_words=5, top=2000
    )
    count_exprs = (
        "phrase_count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
    )
    return phrases.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_exprs, "score"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alignment between byte-level and SentencePiece tokens for each document."""
    tokenizers = (
        TokenizerFile.read(get_tokenizer_path(name))
        for name in (BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE)
    )
    size_columns = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    return align_tokens(read_documents(spark, data_dir), *tokenizers).select(
        "doc_id",
        *(
            F.size(column).cast("long").alias(name)
            for name, column in size_columns.items()
        ),
        *("n_links", "n_best", "count_sum"),
        F.when(F.col("n_links") > 0, F.sha2("listing", 256))
        .otherwise("")
        .alias("groups_sha256"),
    )
