"""Small test corpora and shared test helpers. All texts are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

from tests.support.compare import collect_rows

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "node",
        "row",
        "start",
        "end",
        "size",
        "count",
        "hash",
        "words",
        "block",
        "label",
        "kind",
        "payload",
    ),
    *("_salt", "_id", "_input0", "a.b", "c`d"),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "é ü 😀",
    "\x00 nul",
    "a\x1cb\x85c",
    "12 34",
    "?!",
]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from tuples with the given number of partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def with_ids(texts, first=0):
    return list(enumerate(texts, first))


def words(rng, count, vocabulary=5000):
    def index_to_word(index):
        return string.ascii_lowercase[index % 26] + (
            index_to_word(index // 26) if index >= 26 else ""
        )

    return [index_to_word(rng.randrange(vocabulary)) for _ in range(count)]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = (
            words(rng, rng.randrange(2)) or edited[index : index + 1]
        )
    return edited


def generate_edge_case_corpus(seed):
    """Generate duplicate, near-duplicate, spliced, periodic, long and edge-case texts, with null and duplicate ids."""
    rng = random.Random(seed)
    originals = [words(rng, rng.randrange(5, 200)) for _ in range(25)]
    passage = words(rng, 70)
    long_text = words(rng, 30_000)
    word_lists = [
        *originals,
        *originals[:4],
        *(
            apply_random_edits(rng, rng.choice(originals[:6]), rng.randrange(1, 6))
            for _ in range(90)
        ),
        *(
            words(rng, 20)
            + passage[rng.randrange(30) : rng.randrange(40, 71)]
            + words(rng, 60)
            for _ in range(40)
        ),
        *(words(rng, 150, vocabulary=2) for _ in range(8)),
        *(["ha"] * n for n in (12, 13, 67, 68, 900)),
        long_text,
        apply_random_edits(rng, long_text, 40),
    ]
    texts = [" ".join(word_list) for word_list in word_lists]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        texts[1].replace(" ", "\n\t"),
        "x" * 200,
        "y" * 201,
        "é" * 150,
    ]
    rng.shuffle(texts)
    rows = with_ids(texts, first=-20)
    return [
        *rows,
        *rows[:6],
        *((rows[n][0], rows[n + 50][1]) for n in range(6, 12)),
        (None, texts[3]),
        (None, None),
    ]


def spy_on_row_counts(monkeypatch, module, function_name):
    """Patch a function in ``module`` and return a list that records the output row count of each call."""
    counts = []
    original = getattr(module, function_name)

    def record_row_count(*args):
        df = original(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, function_name, record_row_count)
    return counts


def assert_passes_columns_through(operator, df):
    """Assert that extra columns don't affect results and are preserved unless an output column has the same name."""
    baseline_df = operator(df)
    extra_columns = {
        name: f"my {name}"
        for name in (*CONFLICTING_COLUMN_NAMES, *baseline_df.columns)
        if name not in df.columns
    }
    expected = [extra_columns | row for row in collect_rows(baseline_df)]
    actual = collect_rows(
        operator(
            df.withColumns(
                {name: F.lit(value) for name, value in extra_columns.items()}
            )
        )
    )
    assert len(actual) == len(expected) and all(row in expected for row in actual)


def generate_tokenizer_texts(seed, count=60):
    """Generate random mixes of fragments that tokenizers special-case, plus edge cases and two very long texts."""
    rng = random.Random(seed)
    fragments = [
        *(
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\r\n",
            "\t",
            "\xa0",
            "\u2003",
            "\u3000",
            "\x85",
            "\x1c",
            "\x00",
        ),
        *(
            "the",
            "Tokenization",
            "it",
            "'s",
            "'ll",
            "1234567",
            "3.14",
            "...",
            "?!",
            "=" * 40,
            "É",
            "\u0301",
            "ΟΔΟΣ",
        ),
        *(
            "漢字",
            "😀",
            "ﬁ",
            "<|endoftext|>",
            "<|startoftext|>",
            "<s>",
            "</s>",
            "<unk>",
            "<0x41>",
        ),
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 60))) for _ in range(count)
    ]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        " ",
        "a ",
        "a\u2581 b \u2581",
        " ".join(words(rng, 40_000)),
        "ab=" * 9000,
    ]
