"""Brute-force reference implementations of the corpus operators, evaluated one row or pair at a time."""

import re
from collections import Counter
from itertools import combinations, groupby, product

import numpy as np

from jobpanel.llm.templates import NUMBER_WORDS, CANONICAL_UNITS

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def compute_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def jaccard_components(rows, width, threshold_percent):
    def get_shingles(text):
        words = WORD_PATTERN.findall((text or "").encode().lower().decode())
        return (
            {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
            if words
            else set()
        )

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = compute_component_ids([doc_id for doc_id, _ in rows], edges)
    return [
        {"doc_id": doc_id, "n_shingles": len(shingles), "component_id": component_id}
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def embedding_components(rows, threshold):
    vectors = {
        row: np.array(vector, float)
        for row, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    }
    norms = {row: np.linalg.norm(vector) for row, vector in vectors.items()}
    edges = [
        (a, b)
        for a, b in combinations(vectors, 2)
        if len(vectors[a]) == len(vectors[b])
        and vectors[a] @ vectors[b] / (norms[a] * norms[b]) >= threshold
    ]
    degrees = Counter(row for edge in edges for row in edge)
    ids = [vec_id for vec_id, _ in rows]
    return [
        {
            "vec_id": ids[row],
            "n_links": degrees[row],
            "component_id": component_id,
            "kept": component_id == ids[row],
        }
        for row, component_id in enumerate(compute_component_ids(ids, edges))
    ]


def remove_duplicate_passages(rows, window):
    tokenized = [(doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized:
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            ngram = tuple(words[start : start + window])
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if min_doc_ids[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "kept_text": kept_text,
        }


def remove_duplicate_substrings(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in encoded
        for start in range(len(text) - length + 1)
    )
    for doc_id, text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": sum(removal_mask),
            "removed_spans": [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", removal_mask)
            ],
            "kept_bytes": bytes(
                byte for byte, removed in zip(text, removal_mask) if not removed
            ),
        }


def find_base_pii_spans(text):
    """Return (kind, start, end) for each valid PII match, ordered by start and then by ``BASE_PATTERNS`` order."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collocations(rows, min_count, max_words, subsumed_percent, top_k):
    """Yield the ``top_k`` highest-scoring collocations per language from (doc_id, text, lang) rows."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start, length in product(range(len(words)), range(max_words + 1)):
                counts[
                    "und" if lang is None else lang, *words[start : start + length]
                ] += start + length <= len(words)
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= min_count
    }
    subsumed = {
        (lang, *words[start:end])
        for (lang, *words), n in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * n >= subsumed_percent * counts[lang, *words[start:end]]
    }
    scored = []
    for lang, *words in candidates.keys() - subsumed:
        n, n_words = counts[lang, *words], counts[(lang,)]
        splits = [
            (k, counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        score, *weakest_split = min(
            (1000 * n * n_words // (left * right), k, left, right)
            for k, left, right in splits
        )
        scored.append((lang, " ".join(words), n, *weakest_split, n_words, score))
    names = (
        "lang",
        "phrase",
        "phrase_count",
        "cut",
        "left_count",
        "right_count",
        "n_words",
        "score",
    )
    ranks = Counter()
    for row in sorted(scored, key=lambda row: (-row[-1], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        if ranks[row[0]] <= top_k:
            yield dict(zip(names, row), rank=ranks[row[0]])


def token_alignments(encodings):
    """Align each text's two lists of (id, bytes) tokens by linking the tokens that cover the same byte."""
    rows, links_per_text = [], []
    for sides in encodings:
        byte_to_token = [
            [index for index, (_, token) in enumerate(side) for _ in token]
            for side in sides
        ]
        a_ids, b_ids = ([token_id for token_id, _ in side] for side in sides)
        links, groups = sorted(set(zip(*byte_to_token))), []
        for a, b in links:
            if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][a], groups[-1][1][b] = str(a_ids[a]), str(b_ids[b])
        links_per_text.append([(a_ids[a], b_ids[b]) for a, b in links])
        sizes = {
            "a_sizes": [len(a) for a, _ in groups],
            "b_sizes": [len(b) for _, b in groups],
        }
        listing = ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        rows.append(
            {
                "a_ids": a_ids,
                "b_ids": b_ids,
                **sizes,
                "listing": listing,
                "n_links": len(links),
            }
        )
    counts = Counter(pair for links in links_per_text for pair in links)
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    for row, links in zip(rows, links_per_text):
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in links)
        yield row | {"n_best": n_best, "count_sum": sum(counts[pair] for pair in links)}


def contains_benchmark_item(text, item, window=8):
    """Check every offset of a plain-word text for the item, assuming it shares no text with other items."""

    def classify_word(word):
        if word[0].isdigit() or word in NUMBER_WORDS:
            return "#number"
        return (
            "#unit"
            if word in CANONICAL_UNITS
            else "#name" if word[0].isupper() else word
        )

    def to_template(words):
        return [
            (kind, " ".join(CANONICAL_UNITS.get(word, word) for word in run))
            for kind, run in groupby(words, classify_word)
        ]

    def to_lowercase(words):
        return [(word.lower(), None) for word in words]

    for normalize in (to_template, to_lowercase):
        tokens, pattern, covered = (
            normalize(text.split()),
            normalize(item.split()),
            set(),
        )
        width, literals = min(window, len(pattern)), {
            n for n, (kind, _) in enumerate(pattern) if kind[0] != "#"
        }
        for offset in range(-len(pattern), len(tokens)):
            overlap = range(max(-offset, 0), min(len(pattern), len(tokens) - offset))
            matches = {n for n in overlap if pattern[n][0] == tokens[n + offset][0]}
            windows = (set(range(start, start + width)) for start in matches)
            positions = {
                n
                for span in windows
                if span <= matches and len(span & literals) >= 2
                for n in span
            }
            bindings = {
                (pattern[n][1], tokens[n + offset][1])
                for n in positions
                if pattern[n][0] in ("#name", "#unit")
            }
            if (
                len(bindings)
                == len({source for source, _ in bindings})
                == len({target for _, target in bindings})
            ):
                covered |= positions
        if len(covered) >= min(13, 0.8 * len(pattern)) and len(covered & literals) >= 4:
            return True
    return False
