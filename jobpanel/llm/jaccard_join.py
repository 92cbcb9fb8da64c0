"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending frequency. Two similar sets must then share a shingle within short prefixes, and must
share k shingles if both prefixes are extended by k - 1. Each text uses the k with the lowest estimated cost, trading
longer posting list scans for fewer candidates to verify. The join has five steps:

1. Count every shingle in the corpus, and prune texts whose prefix would contain only shingles unique to them.
2. Sort the remaining texts' shingles, choose their prefixes, and partition them into bounded blocks of likely matches.
3. Self-join each block, which already connects most of any near-duplicate cluster.
4. Find the other blocks where a text's prefix matches a different component and passes the position and length
   filters. Send them a bitmap of a few bits per shingle, which bounds its overlap with their texts (Sandes et al., 2017).
5. Shuffle full sets only to the blocks where that bound meets the threshold, and join them there.

Within a block, "hosts" are the index side of the join and "guests" (``is_guest``) are the probe side.

Pairs are never shuffled, and already connected pairs are not verified, so the components are exact without the cost
being quadratic in the size of a duplicate cluster. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import (
    find_words,
    iter_slices,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    find_run_starts,
    iter_then_release_memory,
)
from jobpanel.llm.bitmaps import iter_difference_lower_bounds, parity_bitmaps
from jobpanel.llm.exchange import Exchange, estimate_bucket_count
from jobpanel.llm.frames import (
    left_join_results,
    deduplicate_for_keys,
    row_key,
    stored,
    text_bytes,
    text_key,
    with_component_ids,
    with_components,
)
from jobpanel.operators.skew import salted_lookup_join, salts_for_hot_keys

MAX_PREFIX_MATCHES = 8
BLOCK_SHINGLES = 600_000

# Fixed overhead added to each text's shingle count, which limits the number of short texts per block.
_TEXT_WEIGHT = 300
_SHARED_OWNER = 0


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the per-text counts. A short text is one shingle."""
    words = find_words(texts, fold_ascii_case=True)
    padded_counts = np.where(words.per_text > 0, np.maximum(words.per_text, width), 0)
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[
        concat_ranges(lengths_to_offsets(padded_counts)[:-1], words.per_text)
    ] = words.hashes()
    shingles, text_indices = hash_ngrams(padded_hashes, padded_counts, width)
    starts = find_run_starts(text_indices)
    for text_shingles in np.split(shingles, starts[1:]):
        text_shingles.sort()
    is_distinct = np.zeros(len(shingles), bool)
    is_distinct[find_run_starts(shingles)] = is_distinct[starts] = True
    return shingles[is_distinct].view(np.int64), np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles in input order, pairing each with its sole owner or ``_SHARED_OWNER`` if it has several."""
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    grouped_owners = owners[order]
    keep_mask, is_shared = np.zeros((2, len(shingles)), bool)
    keep_mask[order[starts]] = True
    is_shared[order[starts]] = np.minimum.reduceat(
        grouped_owners, starts
    ) != np.maximum.reduceat(grouped_owners, starts)
    return shingles[keep_mask], np.where(is_shared, _SHARED_OWNER, owners)[keep_mask]


def _count_exclusive_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``n_private``, the number of shingles found in no other text, for each ``owner`` (text hash)."""
    n_buckets = estimate_bucket_count(texts)
    shingle_exchange = Exchange(("shingle", "owner"), n_buckets)
    owner_exchange = Exchange(("owner", "n"), n_buckets)

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_then_release_memory(iter_slices(batches)):
            shingles, counts = build_shingle_sets(batch["text"], width)
            shingles, owners = _resolve_shingle_owners(
                shingles, np.repeat(batch["owner"].to_numpy(), counts)
            )
            yield shingle_exchange.pack(shingles, shingles, owners)

    def count_in_bucket(shingles: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        _, owners = _resolve_shingle_owners(shingles, owners)
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        release_memory()
        return owner_exchange.pack(owners, owners, counts)

    def sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return pa.record_batch(
            {
                "owner": owners,
                "n_private": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )

    packed_shingles = texts.select("owner", "text").mapInArrow(
        pack_shingles, shingle_exchange.schema
    )
    partial_counts = shingle_exchange.reduce(
        packed_shingles, count_in_bucket, owner_exchange.schema
    )
    return owner_exchange.reduce(
        partial_counts, sum_by_owner, "owner BIGINT, n_private BIGINT"
    )


def _build_text_nodes(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build one node per distinct text, keeping its shingles only if enough are shared for a match to be possible."""

    @F.arrow_udf("STRUCT<size: BIGINT, shingles: ARRAY<BIGINT>>")
    def build_candidate_sets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(pair), ["text", "n_private"]) for pair in batches
        )
        for batch in iter_then_release_memory(iter_slices(record_batches)):
            shingles, sizes = build_shingle_sets(batch["text"], width)
            n_shared = sizes - batch["n_private"].fill_null(0).to_numpy()
            can_match = n_shared * threshold.denominator >= sizes * threshold.numerator
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes * can_match),
                shingles[np.repeat(can_match, sizes)],
            )
            yield pa.StructArray.from_arrays(
                [sizes, shingle_lists], ["size", "shingles"]
            )

    texts = docs.select(
        "doc_id", text_bytes().alias("text"), F.xxhash64(text_bytes()).alias("owner")
    )
    with_counts = salted_lookup_join(
        texts,
        stored(_count_exclusive_shingles(texts, width)),
        ["owner"],
        spread_by=["doc_id"],
    )
    return (
        with_counts.select(
            "doc_id",
            text_key().alias("key"),
            build_candidate_sets("text", "n_private").alias("set"),
        )
        .groupBy("key")
        .agg(F.min("doc_id").alias("least_id"), F.first("set").alias("set"))
        .select(
            "key", "least_id", "set.*", F.monotonically_increasing_id().alias("node")
        )
    )


def with_adaptive_prefixes(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each node's shared ``shingles`` rarest first, and choose its ``prefix`` length and required ``matches``."""
    postings = nodes.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    sorted_sets = (
        salted_lookup_join(
            postings, frequencies, ["shingle"], spread_by=["node"], how="inner"
        )
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("others", "shingle"))).alias("ranked")
        )
        .select(
            "node",
            "size",
            F.col("ranked.shingle").alias("shingles"),
            F.col("ranked.others").alias("others"),
        )
    )
    min_overlap = F.expr(
        f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    min_prefix_length = F.size("shingles") - min_overlap + 1

    def count_postings(prefix_length: Column) -> Column:
        return F.aggregate(
            F.slice("others", 1, prefix_length.cast("int")),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    def estimate_cost(matches: Column) -> Column:
        # Each candidate accounts for `matches` of the prefix's postings, and verifying it scans a full set.
        return F.struct(
            count_postings(min_prefix_length + matches - 1)
            * (1 + F.col("size") / matches),
            matches.alias("matches"),
        )

    match_options = F.sequence(
        F.lit(1), F.least(F.lit(MAX_PREFIX_MATCHES), min_overlap)
    )
    with_matches = sorted_sets.filter(min_prefix_length > 0).withColumn(
        "matches", F.array_min(F.transform(match_options, estimate_cost))["matches"]
    )
    return with_matches.select(
        *("node", "size", "shingles", "matches"),
        (min_prefix_length + F.col("matches") - 1).cast("int").alias("prefix"),
        (count_postings(F.size("shingles")) / F.col("size")).alias("typicality"),
        F.array_min("shingles").alias("family"),
        (F.size("shingles") + _TEXT_WEIGHT).alias("weight"),
    )


def _meets_jaccard_threshold[Number](
    overlap: Number, size: Number, other_size: Number, threshold: Fraction
) -> Number:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _join_block(block: pa.Table, threshold: Fraction, among_hosts: bool) -> pa.Table:
    """Probe an inverted index of the index-side prefixes, and return edges between the components that match."""
    block = block.sort_by([("is_guest", "ascending"), ("typicality", "descending")])
    size, prefix, matches, component = (
        block[name].to_numpy() for name in ("size", "prefix", "matches", "component")
    )
    shingle_lists = block["shingles"].combine_chunks()
    n_shared = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(n_shared)
    vocabulary, shingles = np.unique(
        shingle_lists.flatten().to_numpy(), return_inverse=True
    )

    n_indexed = len(block) - np.count_nonzero(block["is_guest"].to_numpy())
    indexed_shingles = shingles[concat_ranges(offsets[:n_indexed], prefix[:n_indexed])]
    postings = np.repeat(np.arange(n_indexed), prefix[:n_indexed])[
        np.argsort(indexed_shingles)
    ]
    posting_counts = np.bincount(indexed_shingles, minlength=len(vocabulary))
    posting_offsets = lengths_to_offsets(posting_counts)

    labels = component.copy()
    in_probe = np.zeros(len(vocabulary), np.int64)
    for probe in range(1 if among_hosts else n_indexed, len(block)):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        probe_prefix = probe_shingles[: prefix[probe]]
        match_counts = np.bincount(
            postings[
                concat_ranges(
                    posting_offsets[probe_prefix], posting_counts[probe_prefix]
                )
            ]
        )[:probe]
        candidates = np.flatnonzero(
            match_counts >= np.minimum(matches[: len(match_counts)], matches[probe])
        )
        max_overlap = np.minimum(n_shared[candidates], n_shared[probe])
        candidates = candidates[
            _meets_jaccard_threshold(
                max_overlap, size[candidates], size[probe], threshold
            )
        ]
        batch_size = 1
        in_probe[probe_shingles] = 1
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            in_both = in_probe[shingles[concat_ranges(offsets[batch], n_shared[batch])]]
            overlap = np.add.reduceat(in_both, lengths_to_offsets(n_shared[batch])[:-1])
            for matched_label in set(
                labels[
                    batch[
                        _meets_jaccard_threshold(
                            overlap, size[batch], size[probe], threshold
                        )
                    ]
                ]
            ):
                labels[labels == matched_label] = labels[probe]
        in_probe[probe_shingles] = 0
    is_relabelled = labels != component
    return pa.table({"left": component[is_relabelled], "right": labels[is_relabelled]})


def _join_blocks(
    index_df: DataFrame, probe_df: DataFrame, threshold: Fraction, among_hosts: bool
) -> DataFrame:
    columns = [
        "block",
        "component",
        "size",
        "shingles",
        "prefix",
        "matches",
        "typicality",
    ]
    members = index_df.select(*columns, F.lit(False).alias("is_guest")).union(
        probe_df.select(*columns, F.lit(True))
    )
    edges = members.groupBy("block").applyInArrow(
        lambda block: _join_block(block, threshold, among_hosts),
        "left BIGINT, right BIGINT",
    )
    return stored(edges.distinct())


def _split_count(block_shingles: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / block_shingles), F.count("*")).alias(
        "pieces"
    )


def _salted_key(whole: str) -> Column:
    return F.xxhash64(whole, F.pmod(F.xxhash64("node"), "pieces"))


def _explode_salted_keys(whole: str) -> Column:
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.col("pieces") - 1),
            lambda salt: F.xxhash64(whole, salt),
        )
    )


def _find_candidate_probes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (node, block) pairs that could still merge two components. The smaller one is the probe side."""
    component_sizes = members.groupBy("component").agg(
        F.struct(F.count("*"), "component").alias("standing")
    )
    postings = salted_lookup_join(
        members, component_sizes, ["component"], spread_by=["node"], how="inner"
    ).select(
        *("node", "size", "n_shared", "matches", "standing"),
        F.col("block").alias("home"),
        F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias("place", "shingle"),
    )
    # Position filter: the later one of two sets' first `matches` common shingles appears, the less they can overlap.
    max_overlap = "least(n_shared, n_shared - place + matches - 1)"
    max_candidate_size = f"{max_overlap} * {threshold.denominator + threshold.numerator} div {threshold.numerator} - size"
    postings = stored(
        postings.withColumn("largest_partner", F.expr(max_candidate_size)).drop(
            "n_shared", "place"
        )
    )
    posting_stats = postings.groupBy("shingle", F.col("home").alias("block")).agg(
        F.max("standing").alias("highest"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("largest_guest"),
        F.min("matches").alias("least_matches"),
    )
    cross_block_shingles = (
        posting_stats.groupBy("shingle")
        .agg(F.max("highest").alias("top"), F.count("*").alias("blocks"))
        .filter("blocks > 1")
    )
    (salts,) = salts_for_hot_keys(postings, ["shingle"])
    probe_postings = salted_lookup_join(
        postings, cross_block_shingles, ["shingle"], ["node"], "inner", salts
    ).filter("standing < top")
    return (
        salted_lookup_join(
            probe_postings, posting_stats, ["shingle"], ["node"], "inner", salts
        )
        .filter(
            "block != home AND standing < highest AND least_size <= largest_partner AND size <= largest_guest"
        )
        .groupBy("node", "block")
        .agg(
            (F.count("*") >= F.min(F.least("matches", "least_matches"))).alias("enough")
        )
        .filter("enough")
        .drop("enough")
    )


def _split_large_blocks(
    index_df: DataFrame, probe_df: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each block's probe rows into bounded splits, and replicate its index rows to every split.

    Blocks with no probe rows are dropped.
    """
    split_counts = probe_df.groupBy("block").agg(_split_count(block_shingles))
    salted_probes = salted_lookup_join(
        probe_df, split_counts, ["block"], spread_by=["node"]
    ).withColumn("block", _salted_key("block"))
    return (
        index_df.join(split_counts, "block").withColumn(
            "block", _explode_salted_keys("block")
        ),
        salted_probes,
    )


def _prefilter_block(block: pa.Table, threshold: Fraction) -> pa.Table:
    """Keep rows whose bitmap overlap bound allows a match with another component on the opposite side of the join."""
    size, n_shared, component = (
        block[name].to_numpy() for name in ("size", "n_shared", "component")
    )
    is_candidate = np.zeros(len(block), bool)
    for probe_rows, index_rows, min_differences in iter_difference_lower_bounds(
        block["bitmap"].combine_chunks(), block["is_guest"].to_numpy()
    ):
        max_overlap = (
            n_shared[probe_rows, None] + n_shared[index_rows] - min_differences
        ) // 2
        can_match = _meets_jaccard_threshold(
            max_overlap, size[probe_rows, None], size[index_rows], threshold
        )
        can_match &= component[probe_rows, None] != component[index_rows]
        is_candidate[probe_rows[can_match.any(axis=1)]] = is_candidate[
            index_rows[can_match.any(axis=0)]
        ] = True
    return block.select(["node", "home", "is_guest"]).filter(is_candidate)


def _travelling_sets(
    members: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return the ``members`` that need cross-block verification, once per ``block`` they probe or are indexed in."""
    sketches = members.select(
        "node", "block", "component", "size", "n_shared", "weight", "bitmap"
    )
    probe_sketches = stored(
        sketches.drop("block").join(_find_candidate_probes(members, threshold), "node")
    )
    index_df = sketches.selectExpr("*", "block AS home", "false AS is_guest")
    probe_df = probe_sketches.selectExpr("*", "block AS home", "true AS is_guest")
    index_df, probe_df = _split_large_blocks(index_df, probe_df, block_shingles)
    candidates = (
        index_df.unionByName(probe_df)
        .groupBy("block")
        .applyInArrow(
            lambda block: _prefilter_block(block, threshold),
            "node BIGINT, home BIGINT, is_guest BOOLEAN",
        )
    )
    return stored(
        members.drop("block", "bitmap").join(
            candidates.distinct().withColumnRenamed("home", "block"), "node"
        )
    )


def _find_similarity_edges(
    nodes: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return edges (left, right) that give the same connected components as the graph of all similar pairs."""
    shingle_sets = stored(with_adaptive_prefixes(nodes, threshold))
    hub = F.max(F.struct("typicality", "node"))["node"].alias("hub")
    family_stats = shingle_sets.groupBy("family").agg(_split_count(block_shingles), hub)
    with_family_stats = salted_lookup_join(
        shingle_sets, family_stats, ["family"], spread_by=["node"], how="inner"
    )
    members = stored(with_family_stats.withColumn("block", _salted_key("family")))

    # The most typical text of each family (blocking key) probes all of the family's blocks to connect them.
    singletons = members.withColumn("component", F.col("node"))
    hubs = singletons.filter("node = hub AND pieces > 1").withColumn(
        "block", _explode_salted_keys("family")
    )
    local_edges = _join_blocks(singletons, hubs, threshold, among_hosts=True)

    bitmap = F.arrow_udf(parity_bitmaps, "BINARY")("shingles")
    with_bitmaps = members.drop("pieces").withColumns(
        {"n_shared": F.size("shingles").cast("long"), "bitmap": bitmap}
    )
    candidates = _travelling_sets(
        stored(with_components(with_bitmaps, local_edges)), threshold, block_shingles
    )
    index_df, probe_df = _split_large_blocks(
        candidates.filter("NOT is_guest"), candidates.filter("is_guest"), block_shingles
    )
    return local_edges.union(
        _join_blocks(index_df, probe_df, threshold, among_hosts=False)
    )


@scratch_tables()
def _cluster_texts(
    docs: DataFrame, width: int, threshold: float, block_shingles: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Shingles need a word and a threshold in (0, 1], not {width} and {threshold}."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    nodes = stored(_build_text_nodes(docs, width, exact_threshold))
    return stored(
        with_component_ids(
            nodes.drop("shingles"),
            _find_similarity_edges(nodes, exact_threshold, block_shingles),
        ),
        keep=True,
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in each connected component of similar texts.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Two texts match if the Jaccard similarity
    of their shingle sets is greater than or equal to ``threshold``. Texts are never truncated. A text with fewer than
    ``shingle_words`` words is a single shingle, and one that is null or has no words matches nothing. Rows are matched
    by text, even if their ids are duplicated. A row with a null id gets its component's id, if there is one.
    ``block_shingles`` limits per-task memory and does not affect the result. Empty input gives empty output. Input
    columns with the same name as an added column are overwritten, and all others pass through.
    """
    clusters = _cluster_texts(docs, shingle_words, threshold, block_shingles)
    results = clusters.select("key", F.col("size").alias("n_shingles"), "component_id")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
        F.col("component_id")
    )
    return left_join_results(docs, text_key(), results).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component of ``jaccard_components``.

    Ties are broken arbitrarily. Null and blank texts are never treated as duplicates and are all kept. Texts are never
    truncated, and empty input gives empty output. No columns are added, and all pass through regardless of name.
    """
    clusters = _cluster_texts(docs, shingle_words, threshold, BLOCK_SHINGLES)
    representatives = clusters.filter("size > 0 AND least_id <=> component_id").groupBy(
        "component"
    )
    keys_to_keep = representatives.agg(
        F.min(row_key(F.col("key"), F.col("least_id"))).alias("key")
    ).select("key")
    blank_docs = docs.filter(
        F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return deduplicate_for_keys(
        docs, row_key(text_key(), F.col("doc_id")), keys_to_keep
    ).union(blank_docs)
