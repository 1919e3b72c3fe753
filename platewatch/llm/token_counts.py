"""Per-document token counts."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from platewatch.llm.arrays import Ragged, balanced_slices
from platewatch.llm.encoders import Encoder, broadcast_encoder
from platewatch.llm.frames import Columns, annotate


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    segment_bytes: int = 256,
    batch_bytes: int = 1 << 17,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the byte and token counts of the full `text`.

    Texts are split roughly every `segment_bytes` at boundaries no token can span, and the tokenizer
    encodes `batch_bytes` of segments at a time. Token IDs for one very long text therefore need no
    more memory than those for many short ones, and only lengths are returned to Spark. No shuffle
    is required. A span with no safe split point is encoded whole, as is every text if the tokenizer
    does not support splitting.

    Null and empty texts have zero bytes and zero tokens. All rows and other columns are preserved.
    """
    load_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_bytes_and_tokens(batches: Iterator[Ragged]) -> Iterator[Columns]:
        encoder = load_encoder()
        for texts in batches:
            yield texts.lengths, _count_batch_tokens(
                encoder, texts, segment_bytes, batch_bytes
            )

    return annotate(docs, "n_bytes long, n_tokens long", count_bytes_and_tokens)


def _count_batch_tokens(
    encoder: Encoder, texts: Ragged, segment_bytes: int, batch_bytes: int
) -> np.ndarray:
    segments, is_continuation, text_offsets = encoder.split(texts, segment_bytes)
    counts = np.zeros(len(segments), np.int64)
    for batch_slice in balanced_slices(segments.offsets, batch_bytes):
        counts[batch_slice] = encoder.encode(
            segments[batch_slice], is_continuation[batch_slice]
        ).lengths
    return Ragged(counts, text_offsets).sums()
