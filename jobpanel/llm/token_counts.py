"""Count tokens without storing the token ids.

A tokenizer's working memory is about 100 times its input size, and texts range from a single word to a whole book.
Long texts are therefore split into chunks at boundaries that do not affect tokenization, and the chunks are encoded
in batches of equal byte size. Only one count per text is returned to Spark, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.llm.arrays import iter_slices, lengths_to_offsets
from jobpanel.llm.encoders import Encoder, TokenizerFile, split_for_encoder

# These sizes keep the tokenizer's working set in the CPU cache.
PIECE_BYTES = 1 << 10
BATCH_BYTES = 4 << 10


def count_tokens_per_text(
    texts: pa.Array,
    encoder: Encoder,
    separators: bytes,
    piece_bytes: int,
    batch_bytes: int,
) -> np.ndarray:
    """Return the token count for each text."""
    chunks, bounds = split_for_encoder(encoder, texts, separators, piece_bytes)
    lengths = [
        n
        for batch in iter_slices([chunks], batch_bytes)
        for n in encoder.lengths(batch.to_pylist())
    ]
    return np.diff(lengths_to_offsets(np.array(lengths, np.int64))[bounds])


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    piece_bytes: int = PIECE_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 size of ``text``, and ``n_tokens``, its token count from ``tokenizer``.

    The count matches the tokenizer library's result for the full text, with no added tokens, truncation or padding.
    Special token strings follow the library's default handling. ``piece_bytes`` and ``batch_bytes`` limit task memory
    and do not affect the result.

    Both counts are 0 for null or empty text. Invalid UTF-8 bytes are encoded as U+FFFD. The result depends only on
    ``text``, so duplicate rows get the same counts. Empty input produces empty output. Input columns with the same
    name as an added column are overwritten, and all others pass through.
    """
    if min(piece_bytes, batch_bytes) < 1:
        raise ValueError(
            f"Pieces and batches need at least a byte, not {piece_bytes} and {batch_bytes}."
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("BIGINT")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tokenizer_bc.value.load()
        for texts in iter_slices(batches):
            yield pa.array(
                count_tokens_per_text(
                    texts,
                    encoder,
                    tokenizer_bc.value.separators,
                    piece_bytes,
                    batch_bytes,
                )
            )

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens_udf(F.make_valid_utf8("text"))}
    )
