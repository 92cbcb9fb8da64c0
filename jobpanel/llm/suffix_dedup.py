"""Exact substring deduplication of a corpus, using suffix arrays over size-bounded shards.

A suffix array of the whole corpus would not fit in memory, so sliding windows are sharded by content. A window's seed
is its minimizer (the substring with the lowest hash), so identical windows share a seed. Consecutive windows with the
same seed form a passage. A seed that occurs once cannot be part of a repeat, and duplicate passages are indexed once,
with their count. Each shard finds its repeats using the threshold-bounded interval expansion in ``bwt``.

Passages whose seed is too frequent for one shard are split recursively with longer seeds. The longest seed is the
window itself, at which point all passages sharing a seed are identical, so no input can overflow a shard. Passages
are identified by a 128-bit key: the seed hash and the hash of the whole passage.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import (
    flatten_to_bytes,
    iter_slices,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
)
from jobpanel.llm.bwt import bounded_lcp, build_suffix_array
from jobpanel.llm.frames import left_join_results, stored, text_bytes, text_key, total
from jobpanel.llm.spans import Runs, slices_outside_runs, iter_texts_with_runs
from jobpanel.operators.skew import salted_lookup_join

SHARD_BYTES = 1 << 18

_WINDOWS_PER_CHUNK = 1 << 15
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from one position to ``length`` positions by doubling."""
    covered = 1
    while covered < length:
        yield (shift := min(covered, length - covered))
        covered += shift


def _find_minimizer_positions(
    data: np.ndarray, window: int, seed_length: int
) -> np.ndarray:
    """Return the start offset of each window's minimizer of ``seed_length`` bytes, taking the leftmost on ties."""
    byte_hashes = mix64(np.arange(1, 257)).astype(np.uint32)
    multipliers = byte_hashes | 1
    positions = np.empty(max(len(data) - window + 1, 0), np.uint32)
    for start in range(0, len(positions), _WINDOWS_PER_CHUNK):
        hashes = byte_hashes.take(data[start : start + _WINDOWS_PER_CHUNK + window - 1])
        for shift, multiplier in zip(_doubling_shifts(seed_length), multipliers):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        minimizers = hashes.astype(np.uint64) << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        for shift in _doubling_shifts(window - seed_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        positions[start : start + len(minimizers)] = minimizers
    return positions


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], window: int, seed_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages and yield their metadata. Each window belongs to exactly one passage."""
    for batch in iter_slices(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        positions = _find_minimizer_positions(data, window, seed_length)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(positions)] = positions[1:] != positions[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        sizes = (
            np.minimum(bounds[1:] + window - 1, offsets[row_indices + 1]) - bounds[:-1]
        )
        starts, row_indices, sizes = (
            column[sizes >= window] for column in (bounds[:-1], row_indices, sizes)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "copies": batch["copies"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "seed": hash_spans(
                    data,
                    positions[starts].astype(int),
                    np.full(len(starts), seed_length),
                ).view(int),
                "content": hash_spans(data, starts, sizes).view(int),
            }
        )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the byte spans in a shard's passages that are covered by windows occurring at least twice."""
    data, offsets = flatten_to_bytes(shard["text"].combine_chunks())
    sizes = np.diff(offsets)
    bounds = lengths_to_offsets(sizes + 1)
    symbols = np.full(bounds[-1] + 1, _SEPARATOR, np.int16)
    symbols[concat_ranges(bounds[:-1], sizes)], symbols[-1] = (
        data.astype(np.int16) + _FIRST_BYTE,
        _END,
    )
    n_windows = sizes - window + 1
    copies = np.zeros(len(symbols), np.int64)
    copies[concat_ranges(bounds[:-1], n_windows)] = np.repeat(
        shard["copies"].to_numpy(), n_windows
    )

    order = build_suffix_array(symbols, window)
    intervals = np.flatnonzero(bounded_lcp(symbols[order - 1], window) < window)
    occurrences = np.empty_like(copies)
    occurrences[order] = np.repeat(
        np.add.reduceat(copies[order], intervals), np.diff(intervals, append=len(order))
    )

    edges = np.flatnonzero(np.diff(occurrences > 1, prepend=False))
    starts = edges[::2]
    ends = edges[1::2] + window - 1
    rows = np.searchsorted(bounds, starts, side="right") - 1
    return pa.table(
        {
            "key": shard["key"].take(rows),
            "start": starts - bounds[rows],
            "end": ends - bounds[rows],
        }
    )


def _deduplicate_passages(
    occurrences: DataFrame, texts: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return each distinct passage's ``text``, occurrence count (``copies``) and skewed-seed flag (``crowded``)."""
    passages = occurrences.groupBy("seed", "content").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "size")).alias("example"),
    )
    passages = stored(passages.select("seed", "content", "copies", "example.*"))
    skew_flags = passages.groupBy("seed").agg(
        ((F.sum("size") > shard_bytes) & (F.count("*") > 1)).alias("crowded")
    )
    passages_by_text = (
        salted_lookup_join(
            passages, skew_flags.where("crowded"), ["seed"], spread_by=["content"]
        )
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct("seed", "content", "copies", "start", "size", "crowded")
            ).alias("wanted")
        )
    )

    def extract_passage(text: Column, span: Column) -> Column:
        return F.struct(
            F.struct(
                span["seed"].alias("seed"), span["content"].alias("content")
            ).alias("key"),
            span["copies"].alias("copies"),
            text.substr(span["start"] + 1, span["size"]).alias("text"),
            span["crowded"].isNotNull().alias("crowded"),
        )

    # Spark copies a binary column on every access. Binding it to a lambda argument copies it only once per text.
    extracted = F.transform(
        F.array("text"),
        lambda text: F.transform("wanted", lambda span: extract_passage(text, span)),
    )[0]
    return (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(passages_by_text, "key")
        .select(F.inline(extracted))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, seed_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return (key, start, end) for the spans covered by repeated windows in ``texts`` (key, copies, text)."""
    key_type = texts.schema["key"].dataType.simpleString()
    candidates = texts.mapInArrow(
        partial(_split_into_passages, window=window, seed_length=seed_lengths[0]),
        f"key {key_type}, copies BIGINT, start INT, size INT, seed BIGINT, content BIGINT",
    )
    candidates = stored(candidates)
    repeated_seeds = (
        candidates.groupBy("seed")
        .agg(F.sum("copies").alias("n"))
        .where("n > 1")
        .select("seed")
    )
    occurrences = stored(
        salted_lookup_join(
            candidates,
            repeated_seeds,
            ["seed"],
            spread_by=["key", "start"],
            how="inner",
        )
    )
    passages = stored(_deduplicate_passages(occurrences, texts, shard_bytes))

    non_skewed, skewed = (
        passages.where(F.col("crowded") == flag).drop("crowded")
        for flag in (False, True)
    )
    n_shards = max(ceil(total(non_skewed, F.length("text")) / shard_bytes), 1)
    repeats = non_skewed.groupBy(F.pmod("key.seed", F.lit(n_shards))).applyInArrow(
        lambda shard: _find_repeats_in_shard(shard, window),
        "key STRUCT<seed: BIGINT, content: BIGINT>, start BIGINT, end BIGINT",
    )
    if len(seed_lengths) > 1 and not skewed.isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(skewed, window, seed_lengths[1:], shard_bytes)
        )
    per_passage = repeats.groupBy("key.seed", "key.content").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    joined = salted_lookup_join(
        occurrences,
        per_passage,
        ["seed", "content"],
        spread_by=["key", "start"],
        how="inner",
    )
    return joined.withColumn("span", F.explode("spans")).selectExpr(
        "key", "start + span.start AS start", "start + span.end AS end"
    )


def _remove_byte_spans(text: bytes, runs: Runs) -> dict:
    return {"spans": runs, "kept": b"".join(slices_outside_runs(text, runs))}


@scratch_tables()
def remove_repeated_strings(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``. A span can
    split a multibyte character, so ``kept_bytes`` is binary.

    All occurrences are removed, including overlapping ones and those within a single document. Duplicate rows count
    as repeats. Matches never cross document boundaries, and ids are ignored. Texts are never truncated, and null text
    is treated as empty. ``shard_bytes`` limits task memory and does not affect the result. Empty input produces empty
    output. Input columns with the same name as an added column are overwritten, and all others pass through.
    """
    if min_length < 1:
        raise ValueError(f"A repeat has at least one byte, not {min_length}.")

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts in iter_texts_with_runs(batches):
            yield pa.array(
                [_remove_byte_spans(text, runs) for text, runs in texts],
                _DEDUP_RESULT_TYPE,
            )

    texts = docs.select(
        text_key().alias("key"),
        F.lit(1).cast("long").alias("copies"),
        text_bytes().alias("text"),
    )
    seed_lengths = [ceil(min_length * fraction) for fraction in (1 / 5, 3 / 5, 1)]
    spans = _find_repeated_spans(
        texts.where(F.length("text") >= min_length),
        min_length,
        seed_lengths,
        shard_bytes,
    )
    per_text = spans.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed_spans")
    )
    docs_with_spans = left_join_results(docs, text_key(), stored(per_text, keep=True))
    return docs_with_spans.withColumn(
        "kept_bytes", remove_spans_udf(text_bytes(), "removed_spans")
    ).withColumns(
        {
            "removed_spans": F.col("kept_bytes.spans"),
            "kept_bytes": F.col("kept_bytes.kept"),
            "n_bytes": F.length(text_bytes()).cast("long"),
            "n_removed": (F.length(text_bytes()) - F.length("kept_bytes.kept")).cast(
                "long"
            ),
        }
    )
