"""Order-preserving packing of documents into fixed-length training sequences.

The corpus is range-partitioned by `doc_id` into similarly sized shards, each packed independently.
Within a shard, dynamic programming chooses the sequence boundaries that minimize padding plus
the penalties for splitting documents.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import (
    Ragged,
    balanced_slices,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from platewatch.llm.encoders import Encoder, broadcast_encoder
from platewatch.llm.frames import (
    Batches,
    Columns,
    split_batches_by_bytes,
    map_batches,
    text_bytes,
)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long,"
    " sequence_id long, offset long"
)

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_MARKS = tuple(".!?…。！？")
_CLOSING_MARKS = "\"')]”’»"

# Shard boundaries come from sampled ids. Past the sample cap, shards grow in size, not in number.
_SAMPLES_PER_SHARD = 16
_MAX_SAMPLES = 2_000_000

_TASK_BYTES = 40 << 20

# Batching within a task: bytes per word-splitting batch, batches per shared word dictionary,
# and bytes per tokenizer call.
_BLOCK_BYTES = 1 << 18
_BATCHES_PER_RUN = 192
_ENCODED_BYTES = 1 << 17


@dataclass(frozen=True)
class CutCosts:
    """Allowed sequence boundaries and their penalties, measured in padding tokens.

    Cutting at a document's end has no penalty. Mid-sentence cuts are allowed every `stride` tokens.
    """

    sentence_end: int = 16
    mid_sentence: int = 48
    stride: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    capacity: int = 2048,
    costs: CutCosts = CutCosts(),
    shard_bytes: int = 4 << 20,
    horizon: int = 512,
) -> DataFrame:
    """Tokenize documents, split them into pieces and pack them into `capacity`-token sequences.

    Each document is encoded as its token ids followed by `separator_id`, `doc_tokens` in total.
    Each output row is one piece of `doc_id`: `length` tokens beginning at `start`, stored in `ids`
    as little-endian 32-bit integers and placed at `offset` in `sequence_id`. Sequence ids increase
    with `doc_id`, with gaps between shards. Cuts are planned `horizon` sequences ahead. The result
    is independent of input partitioning, and the text is shuffled once.

    Null or empty text produces only the separator. Null ids sort first, and rows with the same id
    are all packed, ordered by text. Other columns are ignored.
    """
    if not 0 < costs.stride <= capacity or horizon < 3:
        raise ValueError(
            "the stride must fit in a sequence, and the horizon must be 3 or more"
        )
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    packer = _ShardPacker(get_encoder().spellings(), capacity, costs, horizon)

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    boundaries, total_bytes = _estimate_shard_boundaries(texts, shard_bytes)
    num_shards = len(boundaries) + 1
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(
        num_shards, num_cores * max(1, math.ceil(total_bytes / _TASK_BYTES / num_cores))
    )

    def get_shard_ids(doc_ids: pa.Array) -> np.ndarray:
        doc_ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return np.searchsorted(broadcast_boundaries.value, doc_ids)

    @F.arrow_udf("int")
    def get_partition_ids(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            get_shard_ids(doc_ids) * num_partitions // num_shards, pa.int32()
        )

    def tokenize_batches(batches: Batches) -> Iterator[tuple[int, pa.Array, Ragged]]:
        for doc_ids, token_ids in _encode_by_words(
            get_encoder(), split_batches_by_bytes(batches, limit=_BLOCK_BYTES)
        ):
            token_ids = _append_separator(token_ids, separator_id)
            shard_ids = get_shard_ids(doc_ids)
            for start, stop in pairwise(group_offsets(shard_ids).tolist()):
                yield int(shard_ids[start]), doc_ids[start:stop], token_ids[start:stop]

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for shard_id, blocks in groupby(tokenize_batches(batches), itemgetter(0)):
            yield from packer.pieces(
                (block[1:] for block in blocks), first_sequence=shard_id << 32
            )

    sorted_texts = texts.repartitionById(
        num_partitions, get_partition_ids("doc_id")
    ).sortWithinPartitions("doc_id", "text")
    return map_batches(sorted_texts, PIECES_SCHEMA, pack_partition)


def find_optimal_cuts(
    positions: list[int], penalties: list[int], capacity: int
) -> list[int]:
    """Return the cuts, from 0 to the last position, that minimize padding plus penalties.

    A sequence from i to j needs `capacity - (j - i)` padding, and the sum of `j - i` is the same
    for every plan. So cost(j) = penalty(j) + capacity + min cost(i) over `j - i <= capacity`. A
    monotonic queue gives that minimum in constant time. Ties go to the later cut.
    """
    cut_points, predecessors = [0, *positions], [0]
    queue = deque([(0, 0)])
    for index, (position, penalty) in enumerate(zip(positions, penalties), start=1):
        while position - cut_points[queue[0][1]] > capacity:
            queue.popleft()
        cost, predecessor = queue[0]
        cost += capacity + penalty
        predecessors.append(predecessor)
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, index))

    path = [len(positions)]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [cut_points[index] for index in reversed(path)]


class _ShardPacker:
    """Packs one shard's document stream, buffering little more than `horizon` sequences."""

    def __init__(
        self, token_strings: list[str], capacity: int, costs: CutCosts, horizon: int
    ):
        stripped_tokens = (token.rstrip(_CLOSING_MARKS) for token in token_strings)
        self._closes = np.array(
            [token.endswith(_SENTENCE_MARKS) for token in stripped_tokens]
        )
        self._opens = np.array([token[:1].isspace() for token in token_strings])
        self._ends_line = np.array([token.endswith("\n") for token in token_strings])
        self._capacity = capacity
        self._costs = costs
        self._lookahead = horizon * capacity

    def pieces(
        self, blocks: Iterable[tuple[pa.Array, Ragged]], first_sequence: int
    ) -> Iterator[Columns]:
        backlog = _Backlog(first_sequence)
        for doc_ids, token_ids in blocks:
            backlog.add(doc_ids, token_ids, *self._candidates(token_ids))
            while len(backlog.ids) > self._lookahead:
                # The lookahead limit forces the last cut, so replan that sequence in the next pass.
                yield backlog.release(self._plan(backlog)[:-1])
        yield backlog.release(self._plan(backlog))

    def _plan(self, backlog: "_Backlog") -> np.ndarray:
        window = slice(np.searchsorted(backlog.positions, self._lookahead, "right"))
        positions = backlog.positions[window].tolist()
        penalties = backlog.penalties[window].tolist()
        return np.array(find_optimal_cuts(positions, penalties, self._capacity))

    def _candidates(self, docs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions and their penalties."""
        has_end_punctuation, has_leading_space, is_boundary = (
            table.take(docs.values, mode="clip")
            for table in (self._closes, self._opens, self._ends_line)
        )
        is_boundary[:-1] |= has_end_punctuation[:-1] & has_leading_space[1:]
        # Keep the separator with the last sentence of its document.
        is_boundary[docs.offsets[1:] - 2] = False
        is_boundary[docs.offsets[1:] - 1] = True

        sentence_offsets = np.flatnonzero(np.append(True, is_boundary))
        stride = self._costs.stride
        cut_counts = (np.diff(sentence_offsets) - 1) // stride + 1
        positions = np.repeat(
            sentence_offsets[:-1], cut_counts
        ) + stride * concat_ranges(1, cut_counts)
        penalties = np.full(len(positions), self._costs.mid_sentence)
        end_indices = np.cumsum(cut_counts) - 1
        positions[end_indices], penalties[end_indices] = (
            sentence_offsets[1:],
            self._costs.sentence_end,
        )
        penalties[np.searchsorted(positions, docs.offsets[1:])] = 0
        return positions, penalties


class _Backlog:
    """Buffer of tokens not yet assigned to a sequence. Positions are relative to its start."""

    def __init__(self, next_sequence: int):
        self.ids = np.zeros(0, "<u4")
        self.positions = self.penalties = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_offsets = np.zeros(1, np.int64)
        self._next_sequence = next_sequence

    def add(
        self,
        doc_ids: pa.Array,
        docs: Ragged,
        positions: np.ndarray,
        penalties: np.ndarray,
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_offsets = np.append(
            self._doc_offsets, docs.offsets[1:] + len(self.ids)
        )
        self.positions = np.append(self.positions, positions + len(self.ids))
        self.penalties = np.append(self.penalties, penalties)
        self.ids = np.append(self.ids, docs.values)

    def release(self, cuts: np.ndarray) -> Columns:
        """Remove the sequences delimited by `cuts` from the buffer and return their pieces."""
        end = cuts[-1]
        docs = Ragged(self.ids, self._doc_offsets)
        pieces = Ragged(self.ids[:end], np.union1d(cuts, np.clip(docs.offsets, 0, end)))
        starts = pieces.offsets[:-1]
        doc_idx = docs.row_at(starts)
        sequence_idx = np.searchsorted(cuts, starts, "right") - 1
        columns = (
            self._doc_ids.take(doc_idx),
            starts - docs.offsets[doc_idx],
            pieces.lengths,
            pieces.to_binary(),
            docs.lengths[doc_idx],
            sequence_idx + self._next_sequence,
            starts - cuts[sequence_idx],
        )
        first_doc = docs.row_at(end)
        remaining = self.positions > end
        self._doc_ids, self._doc_offsets = (
            self._doc_ids[first_doc:],
            docs.offsets[first_doc:] - end,
        )
        self.positions, self.penalties = (
            self.positions[remaining] - end,
            self.penalties[remaining],
        )
        self.ids = self.ids[end:]
        self._next_sequence += len(cuts) - 1
        return columns


def _encode_by_words(
    encoder: Encoder, batches: Batches
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield each batch's `doc_id` and token ids, encoding distinct words once per batch group."""
    splits = (_split_batch_into_words(encoder, batch) for batch in batches)
    while batch_group := list(islice(splits, _BATCHES_PER_RUN)):
        dict_encoded = pa.chunked_array(
            [words for _, words, _ in batch_group]
        ).dictionary_encode()
        word_tokens = _encode_all(
            encoder, dict_encoded.chunk(0).dictionary, continued=True
        )
        token_counts = word_tokens.lengths
        for (doc_ids, words, doc_offsets), chunk in zip(
            batch_group, dict_encoded.chunks, strict=True
        ):
            # The first word of a text may tokenize differently, so encode it separately.
            first_word_idx = np.unique(doc_offsets)[:-1]
            first_word_tokens = _encode_all(
                encoder, words.take(first_word_idx), continued=False
            )
            dict_indices = chunk.indices.to_numpy()
            starts = word_tokens.offsets[dict_indices]
            lengths = token_counts[dict_indices]
            starts[first_word_idx], lengths[first_word_idx] = (
                0,
                first_word_tokens.lengths,
            )
            token_ids = word_tokens.values.take(
                concat_ranges(starts, lengths), mode="clip"
            )
            offsets = lengths_to_offsets(lengths)
            token_ids[
                concat_ranges(offsets[first_word_idx], first_word_tokens.lengths)
            ] = first_word_tokens.values
            yield doc_ids, Ragged(token_ids[: offsets[-2]], offsets[doc_offsets])


def _split_batch_into_words(
    encoder: Encoder, batch: pa.RecordBatch
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return doc ids, words and per-document word offsets, copied so the batch can be freed."""
    words, _, doc_offsets = encoder.split(Ragged.from_binary(batch["text"]))
    # Arrow skips empty chunks, so append a sentinel word that belongs to no document.
    words = pa.concat_arrays(
        [words.to_binary().cast(pa.binary()), pa.array([b" spare"])]
    )
    return pa.concat_arrays([batch["doc_id"]]), words, doc_offsets


def _encode_all(encoder: Encoder, words: pa.Array, continued: bool) -> Ragged:
    rows = Ragged.from_binary(words)
    chunks = [
        rows[chunk] for chunk in balanced_slices(rows.offsets, _ENCODED_BYTES)
    ] or [rows]
    encoded = [
        encoder.encode(chunk, np.full(len(chunk), continued)) for chunk in chunks
    ]
    lengths = np.concatenate([token_ids.lengths for token_ids in encoded])
    return Ragged(
        np.concatenate([token_ids.values for token_ids in encoded]),
        lengths_to_offsets(lengths),
    )


def _append_separator(docs: Ragged, separator_id: int) -> Ragged:
    token_ids = np.insert(docs.values, docs.offsets[1:], separator_id)
    return Ragged(token_ids, lengths_to_offsets(docs.lengths + 1))


def _estimate_shard_boundaries(
    texts: DataFrame, shard_bytes: int
) -> tuple[np.ndarray, float]:
    """Return the maximum id of each shard except the last, and the estimated total text bytes.

    Ids are sampled by hash, with probability proportional to text size.
    """
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    priority = uniform / (F.octet_length("text") + 1)
    sample = (
        texts.select(priority.alias("priority"), "doc_id")
        .where(
            F.col("doc_id").isNotNull()
            & (F.col("priority") < _SAMPLES_PER_SHARD / shard_bytes)
        )
        .orderBy("priority", "doc_id")
        .limit(_MAX_SAMPLES)
        .toArrow()
    )
    doc_ids = np.sort(sample["doc_id"].to_numpy())
    total_bytes = len(doc_ids) / sample["priority"].to_numpy().max(initial=1e-18)
    return np.unique(doc_ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]), total_bytes
