"""Count the phrases in a corpus using the stripes pattern (Lin and Dyer, 2010).

A stripe holds the counts of the words that follow a given prefix. Each task builds stripes for its own texts,
compresses them and shuffles them into buckets by prefix, where they are summed element-wise. A merged stripe
gives the counts of the prefix's extensions, their maximum, and the count of the prefix itself.

Most long phrases occur once, and emitting them all would shuffle many times the corpus size. Since a phrase is never
more frequent than its parts, prefixes grow by one word per pass and are pruned with a Bloom filter of the previous
pass's frequent phrases. The filter has false positives but no false negatives, so all counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.llm.arrays import (
    to_binary_array,
    find_words,
    flatten_to_bytes,
    iter_slices,
    mix64,
    lengths_to_offsets,
    release_memory,
    find_run_starts,
    hash_spans,
    iter_then_release_memory,
)
from jobpanel.llm.exchange import estimate_bucket_count
from jobpanel.llm.frames import stored
from jobpanel.operators.profiles import union_reports

# Maximum number of 12-byte blocks per filter. Beyond four phrases per block, the false positive rate climbs.
MAX_BLOOM_BLOCKS = 1 << 22

_PHRASES_PER_BLOOM_BLOCK = 4
_OCCURRENCES_PER_BUCKET = 1_500_000
_SHARDS_PER_BUCKET = 8
_MAX_TASKS = 100_000
_SLICE_BYTES = 4 << 20

# Phrases never span these bytes.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)).lower(),
    np.uint8,
)

# Catch-all stripe entry for occurrences of the prefix that are not followed by a candidate word.
_OTHER_WORD = ""

# Stripes are serialized as "lang,prefix,shard;word:count:word:count;", since words never contain these separators.
_PACKED_STRIPES_SCHEMA = "bucket INT, n_bytes BIGINT, stripes BINARY"
_MERGED_STRIPES_SCHEMA = "lang STRING, prefix STRING, total BIGINT, peak BIGINT, extensions MAP<STRING, BIGINT>"


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(strings)
    return hash_spans(np.append(data, np.uint8(0)), offsets[:-1], np.diff(offsets))


class _EncodedWords:
    """Dictionary-encoded words of a (lang, text) batch. The batch's vocabulary ends with ``_OTHER_WORD``."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flatten_to_bytes(batch["text"])
        words = find_words(to_binary_array(_NORMALIZATION_TABLE.take(data), offsets))
        word_bytes = words.data[
            (words.data != ord(" "))
            & (words.data != ord("\t"))
            & (words.data != ord("\n"))
        ]
        encoded = to_binary_array(
            word_bytes, lengths_to_offsets(words.lengths)
        ).dictionary_encode()
        langs = batch["lang"]
        self.vocabulary = pa.concat_arrays(
            [encoded.dictionary.view(pa.string()), pa.array([_OTHER_WORD])]
        )
        self.ids, self.word_hashes = encoded.indices.to_numpy(), _hash_strings(
            self.vocabulary
        )
        self.languages = langs.unique()
        self.lang_ids = np.repeat(
            pc.index_in(langs, self.languages).to_numpy(), words.per_text
        )
        self.continues = np.ones(len(self.ids) + 1, bool)
        self.continues[lengths_to_offsets(words.per_text)] = False
        self.continues[
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        ] = False

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and language-specific hash of each phrase of ``length`` words."""
        starts = np.arange(len(self.ids))
        for offset in range(1, length):
            starts = starts[self.continues[starts + offset]]
        hashes = _hash_strings(self.languages)[self.lang_ids[starts]]
        for offset in range(length):
            hashes = mix64(hashes + self.word_hashes[self.ids[starts + offset]])
        return starts, hashes


def _bloom_block_indices(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> 32) * n_blocks >> 32).astype(np.int32)


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the four bits that each hash sets in its block of a blocked Bloom filter."""
    masks = np.zeros_like(hashes)
    for shift in range(0, 24, 6):
        masks |= 1 << (hashes >> shift & 63)
    return masks.view(np.int64)


@dataclass(frozen=True)
class _PrefixFilter:
    """Bloom filter of the frequent phrases of ``length`` words. ``buckets`` is the bucket count for their stripes.

    Each block stores its bits and the number of shards needed by its most frequent phrase.
    """

    length: int
    buckets: int
    bits: np.ndarray
    shards: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = _bloom_bit_masks(hashes)
        return self.bits[_bloom_block_indices(hashes, len(self.bits))] & masks == masks

    def n_shards(self, hashes: np.ndarray) -> np.ndarray:
        return self.shards[_bloom_block_indices(hashes, len(self.shards))].astype(
            np.uint64
        )


def _join_strings(*parts: pa.Array | pa.ChunkedArray, mark: str) -> pa.Array:
    joined = pc.binary_join_element_wise(
        *(part.cast(pa.string()) for part in parts), mark
    )
    return joined.combine_chunks() if isinstance(joined, pa.ChunkedArray) else joined


def _build_local_stripes(
    batch: pa.RecordBatch, prefix_filter: _PrefixFilter
) -> tuple[pa.Array, np.ndarray]:
    """Return the serialized stripes for a batch of texts and the bucket id of each stripe."""
    words = _EncodedWords(batch)
    starts, hashes = words.phrases(prefix_filter.length)
    is_candidate = prefix_filter.may_hold(hashes)
    starts, hashes = starts[is_candidate], hashes[is_candidate]
    next_ids = words.ids.take(starts + prefix_filter.length, mode="clip")
    if prefix_filter.length:
        # An extension can only be frequent if its suffix (all but the first word) is also frequent.
        overlaps_next = (np.diff(starts, append=-1) == 1) & words.continues[starts + 1]
        next_ids[~overlaps_next] = len(words.vocabulary) - 1

    word_columns = {
        f"word{offset}": words.ids[starts + offset]
        for offset in range(prefix_filter.length)
    }
    prefix_columns = {"lang": words.lang_ids[starts], **word_columns, "hash": hashes}
    by_entry = pa.table({**prefix_columns, "next": next_ids}).group_by(
        [*prefix_columns, "next"], use_threads=False
    )
    entries = by_entry.aggregate([([], "count_all")])
    shards = words.word_hashes[entries["next"].to_numpy()] % prefix_filter.n_shards(
        entries["hash"].to_numpy()
    )
    by_stripe = entries.append_column("shard", [shards]).group_by(
        [*prefix_columns, "shard"], use_threads=False
    )
    stripes = by_stripe.aggregate([("next", "list"), ("count_all", "list")])

    next_words, counts = (
        stripes[name].combine_chunks() for name in ("next_list", "count_all_list")
    )
    word_counts = _join_strings(
        words.vocabulary.take(next_words.values), counts.values, mark=":"
    )
    counters = pc.binary_join(
        pa.ListArray.from_arrays(counts.offsets, word_counts), ":"
    )
    empty = pa.repeat("", len(stripes))
    prefixes = _join_strings(
        *([words.vocabulary.take(stripes[name]) for name in word_columns] or [empty]),
        mark=" ",
    )
    keys = _join_strings(
        words.languages.take(stripes["lang"]), prefixes, stripes["shard"], mark=","
    )
    bucket_ids = (
        stripes["hash"].to_numpy() % prefix_filter.buckets + stripes["shard"].to_numpy()
    ) % prefix_filter.buckets
    return _join_strings(keys, counters, empty, mark=";"), bucket_ids.astype(np.int32)


def _pack_stripes(stripes: pa.Array, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Compress stripes into one row per bucket. A separate row and map per stripe would take four times the space."""
    order = np.argsort(bucket_ids, kind="stable")
    codec = pa.Codec("zstd")
    (data, offsets), bucket_starts = flatten_to_bytes(
        stripes.take(order)
    ), find_run_starts(bucket_ids[order])
    chunks = np.split(data, offsets[bucket_starts])[1:]
    sizes = [len(chunk) for chunk in chunks]
    compressed = [codec.compress(chunk, asbytes=True) for chunk in chunks]
    columns = (
        bucket_ids[order[bucket_starts]],
        pa.array(sizes, pa.int64()),
        pa.array(compressed, pa.binary()),
    )
    return pa.record_batch(list(columns), ["bucket", "n_bytes", "stripes"])


def _deinterleave(parts: pa.Array) -> tuple[pa.Array, pa.Array]:
    return parts.take(np.arange(0, len(parts) - 1, 2)), parts.take(
        np.arange(1, len(parts), 2)
    )


def _merge_bucket(packed_stripes: pa.Table, min_count: int) -> pa.Table:
    codec = pa.Codec("zstd")
    sizes = packed_stripes["n_bytes"].to_pylist()
    text = b"".join(map(codec.decompress, packed_stripes["stripes"].to_pylist(), sizes))
    keys, counters = _deinterleave(
        pc.split_pattern(pa.array([text]).view(pa.string()), ";").values
    )
    counters = pc.split_pattern(counters, ":")
    keys = keys.dictionary_encode()
    words, counts = _deinterleave(counters.values)
    words = words.dictionary_encode()
    stripe_ids = np.repeat(keys.indices, counters.value_lengths().to_numpy() // 2)
    entries = pa.table(
        {"stripe": stripe_ids, "word": words.indices, "n": counts.cast(pa.int64())}
    )
    summed = (
        entries.group_by(["stripe", "word"], use_threads=False)
        .aggregate([("n", "sum")])
        .sort_by("stripe")
    )

    stripe, word, n = (summed[name].to_numpy() for name in ("stripe", "word", "n_sum"))
    starts = find_run_starts(stripe)
    is_frequent = (n >= min_count) & (
        word != words.dictionary.index(_OTHER_WORD).as_py()
    )
    offsets = lengths_to_offsets(is_frequent)[np.append(starts, len(n))]
    max_counts = np.maximum.reduceat(n * is_frequent, starts)
    key_parts = pc.split_pattern(keys.dictionary, ",")
    return pa.table(
        {
            "lang": pc.list_element(key_parts, 0),
            "prefix": pc.list_element(key_parts, 1),
            "total": np.add.reduceat(n, starts),
            "peak": pa.array(max_counts, mask=max_counts == 0),
            "extensions": pa.MapArray.from_arrays(
                offsets, words.dictionary.take(word[is_frequent]), n[is_frequent]
            ),
        }
    )


def _aggregate_stripes(
    texts: DataFrame, prefix_filter: _PrefixFilter, min_count: int
) -> DataFrame:
    filter_bc = texts.sparkSession.sparkContext.broadcast(prefix_filter)

    def build_packed_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = iter_slices(batches, _SLICE_BYTES)
        return iter_then_release_memory(
            _pack_stripes(*_build_local_stripes(batch, filter_bc.value))
            for batch in slices
        )

    def merge_stripes(bucket: pa.Table) -> pa.Table:
        stripes = _merge_bucket(bucket, min_count)
        release_memory()
        return stripes

    partitioned = texts.mapInArrow(
        build_packed_stripes, _PACKED_STRIPES_SCHEMA
    ).repartitionById(min(prefix_filter.buckets, _MAX_TASKS), "bucket")
    return stored(
        partitioned.groupBy("bucket").applyInArrow(
            merge_stripes, _MERGED_STRIPES_SCHEMA
        )
    )


def explode_extensions(stripes: DataFrame) -> DataFrame:
    """Return one (lang, phrase, n) row for each frequent extension in ``stripes``."""
    entries = stripes.select(
        "lang", "prefix", F.explode("extensions").alias("word", "n")
    )
    return entries.select(
        "lang",
        F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word").alias("phrase"),
        "n",
    )


def _build_next_prefix_filter(
    stripes: DataFrame, length: int, max_blocks: int
) -> _PrefixFilter | None:
    """Build the next pass's prefix filter from the frequent ``length``-word extensions in ``stripes``, if any."""
    phrases = explode_extensions(stripes).withColumnRenamed("phrase", "text")
    n_phrases, n_occurrences = phrases.agg(F.count("*"), F.sum("n")).first()
    if not n_phrases:
        return None
    n_blocks = min(ceil(n_phrases / _PHRASES_PER_BLOOM_BLOCK), max_blocks)

    def build_filter_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            _, hashes = _EncodedWords(batch).phrases(length)
            columns = [
                _bloom_block_indices(hashes, n_blocks),
                _bloom_bit_masks(hashes),
                batch["n"],
            ]
            yield pa.record_batch(columns, ["cell", "bits", "n"])

    n_buckets = max(
        ceil(n_occurrences / _OCCURRENCES_PER_BUCKET),
        stripes.sparkSession.sparkContext.defaultParallelism,
    )
    n_shards = F.ceil(F.max("n") / n_occurrences * _SHARDS_PER_BUCKET * n_buckets).cast(
        "int"
    )
    by_block = phrases.mapInArrow(
        build_filter_entries, "cell INT, bits BIGINT, n BIGINT"
    ).groupBy("cell")
    block_ids, *block_values = (
        column.to_numpy()
        for column in by_block.agg(F.bit_or("bits"), n_shards).toArrow().columns
    )
    bits = np.zeros(n_blocks, np.int64)
    shards = np.ones(n_blocks, np.int32)
    bits[block_ids], shards[block_ids] = block_values
    return _PrefixFilter(length, n_buckets, bits, shards)


def find_frequent_stripes(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    max_bloom_blocks: int = MAX_BLOOM_BLOCKS,
) -> DataFrame:
    """Return the merged stripes of ``texts`` (lang, text) for every frequent prefix shorter than ``max_words``.

    A phrase is frequent if it occurs at least ``min_count`` times. Each row is (lang, prefix, total, peak, extensions).
    ``extensions`` maps the last word of each frequent extension to its count, and ``peak`` is the maximum of those
    counts. ``total`` is the count of the prefix, or of all words if the prefix is empty. The stripe of a hot prefix is
    split into shards, each with its own words and a partial total. A few infrequent prefixes also get a stripe.
    """
    # Hex-encode language names because they may contain the stripe separators.
    texts, n_buckets = texts.select(
        F.hex("lang").alias("lang"), "text"
    ), estimate_bucket_count(texts)
    initial_filter = _PrefixFilter(
        0, n_buckets, bits=np.array([-1]), shards=np.array([n_buckets])
    )
    passes = [_aggregate_stripes(texts, initial_filter, min_count)]
    while len(passes) < max_words and (
        prefix_filter := _build_next_prefix_filter(
            passes[-1], len(passes), max_bloom_blocks
        )
    ):
        passes.append(_aggregate_stripes(texts, prefix_filter, min_count))
    return union_reports(passes).withColumn("lang", F.unhex("lang").cast("string"))
