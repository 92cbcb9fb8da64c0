"""Align the output of two tokenizers on the same text and count co-occurring token ids.

Tokens are located by their end byte offsets. Where the tokenizations match, the two offset arrays are equal up to an
index shift, and a galloping search skips along that diagonal. Where they differ, the side with the smaller offset
advances until both reach a shared boundary, which gives the index shift for the next run.

A link is a pair of tokens, one from each tokenizer, whose byte ranges overlap. Corpus-wide link counts give each
token's best match in the other vocabulary, as needed for model distillation or embedding transfer.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    iter_slices,
    lengths_to_offsets,
    concat_ranges,
    iter_then_release_memory,
)
from jobpanel.llm.encoders import TokenizerFile, to_encoder_input, split_texts
from jobpanel.llm.frames import left_join_results, stored

# Maximum number of id pair counts to broadcast, at 17 bytes each. Less frequent pairs are looked up with a join.
MAX_BROADCAST_PAIRS = 2_000_000

_LANE_TOKENS = 32
_MAX_PROBE_LENGTH = 256
_MEMORY_BYTES = 7 << 20
_ENCODING_BYTES = 8 << 10
_ID_SLICE_BYTES = 512 << 10

# Delimiters after an id in ``listing``: within one side of a group, after its A side, after the group, at end of text.
_DELIMITERS = [",", "|", ";", ""]

_ALIGNMENT_COLUMN_TYPES = {
    "a_ids": "ARRAY<INT>",
    "b_ids": "ARRAY<INT>",
    "a_sizes": "ARRAY<INT>",
    "b_sizes": "ARRAY<INT>",
    "listing": "STRING",
    "n_links": "BIGINT",
    "n_best": "BIGINT",
    "count_sum": "BIGINT",
}


def _smallest_id_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest integer dtype that fits every token id, used to pack ids between passes."""
    return np.min_scalar_type(vocab_size - 1).newbyteorder("<")


class _LoadedTokenizer:
    """A task-local tokenizer instance."""

    def __init__(self, file: TokenizerFile):
        self._encoder = file.load(special_strings=False)
        self._tokens = pa.array(self._encoder.token_bytes())

    def encode(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return packed ids for the space-prefixed ``words``, and whether each word round-trips exactly."""
        lengths, ids = [], []
        for batch in iter_slices(
            [to_encoder_input(words, np.ones(len(words), bool), self._encoder)],
            _ENCODING_BYTES,
        ):
            encoded = self._encoder.ids(batch.to_numpy(zero_copy_only=False).tolist())
            lengths += map(len, encoded)
            ids += chain.from_iterable(encoded)
        ids = np.array(ids, _smallest_id_dtype(len(self._tokens)))
        bounds = lengths_to_offsets(np.array(lengths, np.int64))
        data, offsets = flatten_to_bytes(self._tokens.take(ids))
        return to_binary_array(ids, bounds), pc.equal(
            to_binary_array(data, offsets[bounds]), words
        ).to_numpy(False)


class _WordEncodingCache:
    """A task-local cache of both tokenizers' ids per word, to avoid re-encoding. Cleared entirely when full."""

    def __init__(self, files: tuple[TokenizerFile, TokenizerFile]):
        self._sides = [_LoadedTokenizer(file) for file in files]
        self._separators = (
            b" " if all(b" " in file.separators for file in files) else b""
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._is_exact = pa.array([], pa.binary()), np.zeros(0, bool)
        self._id_lists = [self._words] * 2

    def _numbered(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return the cache index of each word."""
        n_cached = len(self._words)
        indexed = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = indexed.dictionary
        id_lists, is_exact = zip(
            *(tokenizer.encode(self._words[n_cached:]) for tokenizer in self._sides)
        )
        self._id_lists = [
            pa.concat_arrays(lists) for lists in zip(self._id_lists, id_lists)
        ]
        self._is_exact = np.append(self._is_exact, np.logical_and(*is_exact))
        return indexed.indices[n_cached:].to_numpy()

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each tokenizer's packed ids per text. Both are empty if either fails to round-trip the text."""
        if self._words.nbytes > _MEMORY_BYTES:
            self._forget()
        words, bounds = split_texts(texts, self._separators)
        indices = self._numbered(words)
        is_lossless = np.diff(lengths_to_offsets(~self._is_exact[indices])[bounds]) == 0
        indices, bounds = indices[
            np.repeat(is_lossless, np.diff(bounds))
        ], lengths_to_offsets(np.diff(bounds) * is_lossless)
        ids_by_word = (
            flatten_to_bytes(lists.take(indices)) for lists in self._id_lists
        )
        return [to_binary_array(data, offsets[bounds]) for data, offsets in ids_by_word]


def _encode_batches(
    batches: Iterator[pa.Array], files: tuple[TokenizerFile, TokenizerFile]
) -> Iterator[pa.Array]:
    cache = _WordEncodingCache(files)
    for texts in iter_slices(batches):
        yield pa.StructArray.from_arrays(cache.encode(texts), ["a", "b"])


def encode_both(
    docs: DataFrame, first: TokenizerFile, second: TokenizerFile
) -> DataFrame:
    """Replace ``text`` with ``a_ids`` and ``b_ids`` as packed bytes. See ``align_tokens`` for the encoding rules."""
    files = docs.sparkSession.sparkContext.broadcast((first, second))

    @F.arrow_udf("STRUCT<a: BINARY, b: BINARY>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_then_release_memory(_encode_batches(batches, files.value))

    prefixed_text = F.when(
        F.is_valid_utf8("text") & (F.col("text") != ""), F.concat(F.lit(" "), "text")
    )
    encoded = docs.withColumn("text", encode_udf(prefixed_text))
    return encoded.withColumns(
        {"a_ids": F.col("text.a"), "b_ids": F.col("text.b")}
    ).drop("text")


def diagonal_run_lengths(
    a_windows: np.ndarray,
    b_windows: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching end offsets from each pair of start indices ``a`` and ``b``, capped at ``limits``.

    Row i of ``a_windows`` and ``b_windows`` holds the ``_MAX_PROBE_LENGTH`` end offsets starting at index i.
    """
    runs = np.zeros_like(a)
    active = np.flatnonzero(limits)
    width = 1
    while len(active):
        equal = (
            a_windows[a[active] + runs[active], :width]
            == b_windows[b[active] + runs[active], :width]
        )
        all_equal = equal.all(axis=1)
        runs[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active = active[all_equal & (runs[active] < limits[active])]
        width = min(2 * width, _MAX_PROBE_LENGTH)
    return np.minimum(runs, limits)


def find_last_aligned_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return the index of the B token containing each A token's last byte. The final end offsets must be equal.

    A sequential scan would need one Python iteration per group. Instead, the scan is vectorized across lanes, each
    starting at a shared token boundary and stopping where the next lane starts.
    """
    a_candidates = np.arange(_LANE_TOKENS, len(a_ends), _LANE_TOKENS)
    b_candidates = np.searchsorted(b_ends, a_ends[a_candidates - 1])
    is_shared = b_ends[b_candidates] == a_ends[a_candidates - 1]
    a = np.append(0, a_candidates[is_shared])
    b = np.append(0, b_candidates[is_shared] + 1)
    stops = np.append(a[1:], len(a_ends))
    shift_deltas = np.zeros(len(a_ends), np.int32)
    windows = [
        sliding_window_view(np.pad(ends, (0, _MAX_PROBE_LENGTH)), _MAX_PROBE_LENGTH)
        for ends in (a_ends, b_ends)
    ]
    while len(a):
        runs = diagonal_run_lengths(*windows, a, b, stops - a)
        unfinished = a + runs < stops
        a = (a + runs)[unfinished]
        b = (b + runs)[unfinished]
        stops = stops[unfinished]
        misaligned = np.arange(len(a))
        while len(misaligned):
            a_is_behind = a_ends[a[misaligned]] < b_ends[b[misaligned]]
            a[misaligned] += a_is_behind
            b[misaligned] += ~a_is_behind
            shift_deltas[a[misaligned]] += np.where(a_is_behind, -1, 1)
            misaligned = misaligned[a_ends[a[misaligned]] != b_ends[b[misaligned]]]
        a, b = a + 1, b + 1
    return np.arange(len(shift_deltas)) + np.cumsum(shift_deltas)


class Alignment:
    """Alignment groups and links for a batch of texts, aligned as one concatenated sequence."""

    def __init__(
        self, batch: pa.RecordBatch, token_sizes: tuple[np.ndarray, np.ndarray]
    ):
        self._ids, self._text_bounds = [], []
        for name, sizes in zip(("a_ids", "b_ids"), token_sizes):
            (data, offsets), id_type = flatten_to_bytes(
                batch[name]
            ), _smallest_id_dtype(len(sizes))
            self._ids.append(data.view(id_type).astype(np.int32))
            self._text_bounds.append(offsets // id_type.itemsize)
        a_ends, b_ends = (
            np.cumsum(sizes[ids], dtype=np.int64)
            for sizes, ids in zip(token_sizes, self._ids)
        )
        self._partners = find_last_aligned_tokens(a_ends, b_ends)
        self._closes_group = b_ends[self._partners] == a_ends

    def id_lists(self) -> list[pa.Array]:
        return list(map(pa.ListArray.from_arrays, self._text_bounds, self._ids))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the links as packed id pairs (A id in the upper 32 bits), and the offsets of each text's links."""
        b_starts = np.append(0, self._partners + self._closes_group)[:-1]
        n_links, (a_ids, b_ids) = self._partners - b_starts + 1, self._ids
        pairs = (
            np.repeat(a_ids.astype(np.int64) << 32, n_links)
            | b_ids[concat_ranges(b_starts, n_links)]
        )
        return pairs, lengths_to_offsets(n_links)[self._text_bounds[0]]

    def groups(self, id_strings: pa.Array) -> list[pa.Array]:
        """Return each text's A and B group sizes and listing. ``id_strings`` holds every id with every delimiter."""
        last_a_indices = np.flatnonzero(self._closes_group)
        last_indices = last_a_indices, self._partners[last_a_indices]
        sizes = [
            np.diff(indices, prepend=-1).astype(np.int32) for indices in last_indices
        ]
        group_bounds = np.searchsorted(last_a_indices, self._text_bounds[0])

        a_codes, b_codes = (ids * len(_DELIMITERS) for ids in self._ids)
        a_codes[last_indices[0]] += _DELIMITERS.index("|")
        b_codes[last_indices[1]] += _DELIMITERS.index(";")
        b_codes[np.unique(self._text_bounds[1])[1:] - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")
        is_a = np.repeat(
            np.tile([True, False], len(last_a_indices)), np.column_stack(sizes).ravel()
        )
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        data, offsets = flatten_to_bytes(id_strings.take(codes))
        listing = to_binary_array(data, offsets[sum(self._text_bounds)]).view(
            pa.string()
        )
        return [
            *(
                pa.ListArray.from_arrays(group_bounds, side_sizes)
                for side_sizes in sizes
            ),
            listing,
        ]


def _iter_token_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return iter_then_release_memory(iter_slices(batches, _ID_SLICE_BYTES, "a_ids"))


def _broadcast_token_sizes(df: DataFrame, *files: TokenizerFile) -> Broadcast:
    sizes = tuple(
        np.fromiter(map(len, file.load().token_bytes()), np.int32) for file in files
    )
    return df.sparkSession.sparkContext.broadcast(sizes)


def _aggregate_link_counts(encoded: DataFrame, token_sizes: Broadcast) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_token_slices(batches):
            pairs, _ = Alignment(batch, token_sizes.value).links()
            yield pa.record_batch(pc.value_counts(pairs).flatten(), ["pair", "n"])

    partial_counts = encoded.select("a_ids", "b_ids").mapInArrow(
        count_pairs, "pair BIGINT, n BIGINT"
    )
    ids = F.expr("int(shiftright(pair, 32))").alias("a_id"), F.expr(
        f"int(pair % {1 << 32})"
    ).alias("b_id")
    counts = partial_counts.groupBy(*ids).agg(F.sum("n").alias("n_links"))
    return counts.withColumn(
        "is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id"))
    )


def count_links(
    encoded: DataFrame, first: TokenizerFile, second: TokenizerFile
) -> DataFrame:
    """Build the vocabulary mapping table (a_id, b_id, n_links, is_best) from the output of ``encode_both``.

    ``is_best`` marks the most frequently linked pairs for each B id, including ties. All rows are counted, including
    duplicates, and other columns are ignored. Input with no tokens produces no pairs.
    """
    return _aggregate_link_counts(
        encoded, _broadcast_token_sizes(encoded, first, second)
    )


class _CommonPairs(NamedTuple):
    """A lookup table of link counts for the most frequent id pairs, sorted by pair."""

    pairs: np.ndarray
    n_links: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "_CommonPairs":
        """Build the lookup table, appending a zero-count sentinel for pairs missing from ``counts``."""
        a_ids, b_ids, n_links, is_best = counts.sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        ).columns
        pairs = a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()
        return cls(
            np.append(pairs, np.iinfo(np.int64).max),
            np.append(n_links, 0),
            np.append(is_best, False),
        )

    def places(self, pairs: np.ndarray) -> np.ndarray:
        indexed = pa.array(pairs).dictionary_encode()
        unique_pairs = indexed.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, unique_pairs)
        return np.where(
            self.pairs[indices] == unique_pairs, indices, len(self.pairs) - 1
        )[indexed.indices.to_numpy()]


def _common_pair_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that at most ``max_pairs`` pairs meet."""
    n_pairs = 0
    for n_bits, bucket_size in sorted(
        counts.groupBy(F.length(F.bin("n_links"))).count().collect(), reverse=True
    ):
        n_pairs += bucket_size
        if n_pairs > max_pairs:
            return 1 << n_bits
    return 1


def _tokens_key() -> Column:
    """Build a join key from a 128-bit hash of the row's tokens."""
    return F.concat_ws(" ", *(F.xxhash64(F.lit(seed), "a_ids") for seed in range(2)))


def _score_rare_pairs(
    encoded: DataFrame,
    rare_counts: DataFrame,
    common: Broadcast,
    token_sizes: Broadcast,
) -> DataFrame:
    """Sum the score contributions of rare pairs per text ``key``. Rare pairs cannot be hot keys in the join."""

    def extract_rare_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_token_slices(batches):
            pairs, bounds = Alignment(batch, token_sizes.value).links()
            missing = np.flatnonzero(
                common.value.n_links[common.value.places(pairs)] == 0
            )
            links = np.stack(
                [
                    np.searchsorted(bounds, missing, "right") - 1,
                    *np.divmod(pairs[missing], 1 << 32),
                ]
            )
            (row_indices, *ids), counts = np.unique(links, axis=1, return_counts=True)
            yield pa.record_batch(
                [batch["key"].take(row_indices), *ids, counts],
                ["key", "a_id", "b_id", "n"],
            )

    keyed = encoded.select(_tokens_key().alias("key"), "a_ids", "b_ids")
    links = keyed.mapInArrow(
        extract_rare_links, "key STRING, a_id BIGINT, b_id BIGINT, n BIGINT"
    ).distinct()
    scores = F.expr("sum(IF(is_best, n, 0)) AS n_best"), F.expr(
        "sum(n * n_links) AS count_sum"
    )
    return links.join(rare_counts, ["a_id", "b_id"]).groupBy("key").agg(*scores)


@scratch_tables()
def align_tokens(
    docs: DataFrame,
    first: TokenizerFile,
    second: TokenizerFile,
    most_copied_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``text`` with its token ids from two tokenizers, A and B, and add their alignment.

    Both tokenizers encode the full text with a leading space, treating special token strings as plain text.
    Token boundaries shared by A and B split the tokens into groups. The added columns are:

    - ``a_ids`` and ``b_ids``, the token ids, and ``a_sizes`` and ``b_sizes``, the token counts per group;
    - ``listing``, the ids serialized by group, as in ``a1,a2|b1;a3|b2,b3``;
    - ``n_links``, the number of A and B token pairs whose byte ranges overlap;
    - ``n_best``, the number of links whose id pair is the most frequent in the corpus for its B id, including ties;
    - ``count_sum``, the sum of the corpus-wide counts of each link's id pair.

    A text gets no tokens, zero counts and an empty listing if it is null, empty or invalid UTF-8, or if either
    tokenizer fails to round-trip it. All rows are counted, including duplicates. ``most_copied_pairs`` limits the
    broadcast size and does not affect the result. Empty input produces empty output. Input columns with the same name
    as an added column are overwritten, and all others pass through.
    """
    encoded = stored(encode_both(docs, first, second), keep=True)
    token_sizes = _broadcast_token_sizes(docs, first, second)
    counts = stored(_aggregate_link_counts(encoded, token_sizes))
    is_common = F.col("n_links") >= (
        min_count := _common_pair_threshold(counts, most_copied_pairs)
    )
    common = docs.sparkSession.sparkContext.broadcast(
        _CommonPairs.of(counts.filter(is_common).toArrow())
    )
    if min_count > 1:
        rare_scores = _score_rare_pairs(
            encoded, counts.filter(~is_common), common, token_sizes
        )
        encoded = left_join_results(
            encoded, _tokens_key(), stored(rare_scores, keep=True)
        )
    else:
        encoded = encoded.withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})

    @F.arrow_udf(
        f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in _ALIGNMENT_COLUMN_TYPES.items())}>"
    )
    def align_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        n_ids = max(map(len, token_sizes.value))
        id_strings = pa.array(
            [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _DELIMITERS],
            pa.large_string(),
        )
        for batch in _iter_token_slices(
            pa.record_batch(list(arrays), ["a_ids", "b_ids"]) for arrays in batches
        ):
            alignment = Alignment(batch, token_sizes.value)
            pairs, bounds = alignment.links()
            indices = common.value.places(pairs)
            scores = (
                np.diff(lengths_to_offsets(metric[indices])[bounds])
                for metric in (common.value.is_best, common.value.n_links)
            )
            columns = [
                *alignment.id_lists(),
                *alignment.groups(id_strings),
                np.diff(bounds),
                *scores,
            ]
            yield pa.StructArray.from_arrays(columns, list(_ALIGNMENT_COLUMN_TYPES))

    fields = {name: F.col(f"listing.{name}") for name in _ALIGNMENT_COLUMN_TYPES}
    totals = {
        name: fields[name] + F.zeroifnull(name) for name in ("n_best", "count_sum")
    }
    return encoded.withColumn("listing", align_udf("a_ids", "b_ids")).withColumns(
        fields | totals
    )
