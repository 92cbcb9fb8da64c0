"""Remove passages that also occur in an earlier document, using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Documents are split into blocks that overlap by ``window - 1`` words. An index over the windows of all blocks maps
each block to candidate reference blocks in earlier documents. The block is then factorized greedily against those
references: each factor is the longest word sequence found in any of them. Factors at least one window long are
duplicate spans. Greedy parsing alone would miss a duplicate that straddles the end of a factor, so parsing resumes at
the first window that crosses that boundary.

Fingerprints are only used to select the references; factors are found by comparing the words themselves.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import (
    combine_hashes,
    find_words,
    iter_slices,
    hash_ngrams,
    find_run_starts,
)
from jobpanel.llm.exchange import Exchange, estimate_bucket_count
from jobpanel.llm.frames import left_join_results, row_key, stored, text_bytes, text_key
from jobpanel.llm.spans import Runs, slices_outside_runs, iter_texts_with_runs
from jobpanel.operators.skew import salted_lookup_join

BLOCK_WINDOWS = 512

# A block is keyed by its document id and `tag`, the checksum of its words. A tag collision only adds a reference.
_BLOCK_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "doc_id": pa.int64(),
        "tag": pa.int64(),
        "first_word": pa.int64(),
        "text": pa.binary(),
    }
)
_LINK_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "tag", "source_id", "source_tag"), pa.int64())
)
_FACTOR_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "source_id": pa.int64(),
    }
)
_DEDUP_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], window: int, block_windows: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches):
        blocks = []
        for doc in batch.to_pylist():
            words = doc["text"].split()
            for start in range(0, len(words) - window + 1, block_windows):
                text = b" ".join(words[start : start + block_windows + window - 1])
                blocks.append(
                    {**doc, "tag": zlib.crc32(text), "first_word": start, "text": text}
                )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _find_earliest_indices(fingerprints: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each entry, return the index of an entry with the same fingerprint and the smallest document id."""
    order = np.argsort(fingerprints)
    starts = find_run_starts(fingerprints[order])
    ids = doc_ids[order]
    sizes = np.diff(starts, append=len(order))
    is_min_id = ids == np.repeat(np.minimum.reduceat(ids, starts), sizes)
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(
        np.maximum.reduceat(np.where(is_min_id, order, -1), starts), sizes
    )
    return earliest


def _deduplicate_rows(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deduplicate rows by hash, returning the hashes followed by the deduplicated columns."""
    hashes, indices = np.unique(combine_hashes(*columns), return_index=True)
    return hashes, *(column[indices] for column in columns)


def _link_to_earliest(
    earliest: np.ndarray, doc_ids: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, ...]:
    later = np.flatnonzero(doc_ids > doc_ids[earliest])
    return _deduplicate_rows(
        doc_ids[later], tags[later], doc_ids[earliest[later]], tags[earliest[later]]
    )


def _build_index_entries(blocks: pa.RecordBatch, window: int) -> tuple[np.ndarray, ...]:
    """Build the (fingerprint, doc_id, tag) index entries for a batch of blocks.

    Each window is emitted only for its earliest document in the batch, so frequent windows do not skew their buckets.
    A link from a later block to that document is encoded as two entries that share a link-specific fingerprint.
    """
    words = find_words(blocks["text"])
    fingerprints, block_indices = hash_ngrams(words.hashes(), words.per_text, window)
    doc_ids, tags = (
        blocks[name].to_numpy()[block_indices] for name in ("doc_id", "tag")
    )
    earliest = _find_earliest_indices(fingerprints, doc_ids)
    emit_mask = (earliest == np.arange(len(earliest))) | (
        (doc_ids == doc_ids[earliest]) & (tags != tags[earliest])
    )
    link_hashes, later_ids, later_tags, source_ids, source_tags = _link_to_earliest(
        earliest, doc_ids, tags
    )
    return (
        np.concatenate([fingerprints[emit_mask], link_hashes, link_hashes]),
        np.concatenate([doc_ids[emit_mask], later_ids, source_ids]),
        np.concatenate([tags[emit_mask], later_tags, source_tags]),
    )


def _find_reference_links(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    """Link each block to blocks of earlier documents that together contain all of its duplicate windows."""
    n_buckets = estimate_bucket_count(texts)
    index_exchange = Exchange(("fingerprint", "doc_id", "tag"), n_buckets)
    link_exchange = Exchange(tuple(_LINK_SCHEMA.names), n_buckets)

    def pack_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in iter_slices(_split_into_blocks(batches, window, block_windows)):
            columns = _build_index_entries(blocks, window)
            yield index_exchange.pack(columns[0], *columns)

    def pack_links(
        fingerprints: np.ndarray, doc_ids: np.ndarray, tags: np.ndarray
    ) -> pa.RecordBatch:
        return link_exchange.pack(
            *_link_to_earliest(
                _find_earliest_indices(fingerprints, doc_ids), doc_ids, tags
            )
        )

    # Entries depend on which blocks share a batch, so a retried task must see its rows in the same order.
    packed_entries = texts.sortWithinPartitions("doc_id", "key").mapInArrow(
        pack_index_entries, index_exchange.schema
    )
    packed_links = index_exchange.reduce(
        packed_entries, pack_links, link_exchange.schema
    )
    return link_exchange.reduce(
        packed_links,
        lambda *columns: pa.record_batch(
            list(_deduplicate_rows(*columns)[1:]), _LINK_SCHEMA
        ),
        from_arrow_schema(_LINK_SCHEMA),
    )


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    mismatches = (
        pos
        for pos, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatches, min(len(left), len(right)))


def find_long_factors(
    words: list[bytes], references: list[list[bytes]], window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, reference index) for greedy factors that cover every window found in a reference."""
    index = defaultdict(list)
    for ref_idx, reference in enumerate(references):
        for pos, ngram in enumerate(
            zip(*(reference[offset:] for offset in range(window)))
        ):
            index[ngram].append((ref_idx, pos))
    start = 0
    while start + window <= len(words):
        end = start
        for ref_idx, pos in index.get(tuple(words[start : start + window]), ()):
            reference = references[ref_idx]
            # A longer factor must also match the word just past the end of the current best one.
            if (
                reference[pos + end - start : pos + end - start + 1]
                == words[end : end + 1]
            ):
                if (
                    match_end := start
                    + _common_prefix_length(words[start:], reference[pos:])
                ) > end:
                    end, best_ref_idx = match_end, ref_idx
        if end > start:
            yield start, end, best_ref_idx
        start = max(start, end - window) + 1


def _factorize_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches):
        factors = []
        for block in batch.to_pylist():
            sources, offset = block["sources"], block["first_word"]
            references = [source["text"].split() for source in sources]
            factors += (
                {
                    "key": block["key"],
                    "start": offset + start,
                    "end": offset + end,
                    "source_id": sources[i]["source_id"],
                }
                for start, end, i in find_long_factors(
                    block["text"].split(), references, window
                )
            )
        yield pa.RecordBatch.from_pylist(factors, _FACTOR_SCHEMA)


def _find_duplicate_spans(
    texts: DataFrame, window: int, block_windows: int
) -> DataFrame:
    links = stored(_find_reference_links(texts, window, block_windows))
    linked_keys = (
        links.select("doc_id", "tag")
        .union(links.select("source_id", "source_tag"))
        .distinct()
    )
    split_texts = partial(
        _split_into_blocks, window=window, block_windows=block_windows
    )
    blocks = texts.mapInArrow(split_texts, from_arrow_schema(_BLOCK_SCHEMA)).join(
        linked_keys, ["doc_id", "tag"], "semi"
    )
    blocks = stored(blocks.distinct())
    sources = blocks.selectExpr(
        "doc_id AS source_id", "tag AS source_tag", "text"
    ).distinct()
    references = (
        salted_lookup_join(
            links,
            sources,
            ["source_id", "source_tag"],
            spread_by=["doc_id"],
            how="inner",
        )
        .groupBy("doc_id", "tag")
        .agg(
            F.sort_array(F.collect_list(F.struct("source_id", "text"))).alias("sources")
        )
    )
    blocks_with_sources = blocks.join(references, ["doc_id", "tag"])
    return blocks_with_sources.mapInArrow(
        partial(_factorize_blocks, window=window), from_arrow_schema(_FACTOR_SCHEMA)
    )


def _remove_word_spans(text: bytes, runs: Runs) -> dict:
    words = text.split()
    kept_words = (
        list(chain.from_iterable(slices_outside_runs(words, runs))) if runs else words
    )
    return {
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "kept": b" ".join(kept_words),
    }


@scratch_tables()
def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (remaining words joined by single spaces) and ``duplicate_spans``
    (start, end, source_id), given as word offsets with an exclusive end. Words are split on ASCII whitespace.

    Texts are never truncated, and a null text has no words. Rows with the same ``doc_id`` are not deduplicated against
    each other, and rows with a null id are excluded from matching. ``block_windows`` changes how spans are split,
    but not which words they cover. Empty input produces empty output. Input columns with the same name as an added
    column are overwritten, and all others pass through.
    """

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts in iter_texts_with_runs(batches):
            yield pa.array(
                [_remove_word_spans(text, runs) for text, runs in texts],
                _DEDUP_RESULT_TYPE,
            )

    join_key = row_key(text_key(), F.col("doc_id"))
    texts = docs.select(
        join_key.alias("key"), F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()
    spans = _find_duplicate_spans(texts, window, block_windows).groupBy("key")
    span_lists = spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "source_id"))).alias(
            "duplicate_spans"
        )
    )
    docs_with_spans = left_join_results(docs, join_key, stored(span_lists, keep=True))
    return docs_with_spans.withColumn(
        "kept_text", remove_spans(text_bytes(), "duplicate_spans")
    ).withColumns(
        {
            "duplicate_spans": F.coalesce("duplicate_spans", F.array()),
            "kept_text": F.col("kept_text.kept").cast("string"),
            "n_words": F.col("kept_text.n_words"),
            "n_removed": F.col("kept_text.n_removed"),
        }
    )
