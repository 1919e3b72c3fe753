"""Pretrained tokenizer wrappers, and safe split points that leave tokenization unchanged."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from platewatch.llm.arrays import Ragged, group_offsets, lengths_to_offsets
from platewatch.llm.words import SPACE

# The symbol SentencePiece uses to represent a space.
_WORD_BOUNDARY_MARKER = "▁"

# Matches added tokens that cannot contain a safe split point.
_SPLIT_SAFE_TOKEN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)

# The tokenizer libraries are fastest on strings of about this many bytes.
_STRING_BYTES = 2048


class Encoder(ABC):
    """Encodes text segments as token ids, with no special tokens, truncation or padding."""

    # True if no token in the vocabulary spans a safe split point.
    splittable: bool

    @abstractmethod
    def encode(self, segments: Ragged, is_continuation: np.ndarray) -> Ragged:
        """Return token ids per segment. Continuations start at a safe split point, others start a text."""

    @abstractmethod
    def spellings(self) -> list[str]:
        """Return the decoded text of every token id."""

    def split(
        self, texts: Ragged, target_bytes: int = 1
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Split texts into segments of roughly `target_bytes`, using only safe split points.

        Returns the segments, a mask of continuation segments, and per-text segment offsets.
        """
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        if self.splittable:
            split_points = self._cuts(texts.values)
            is_boundary[
                (
                    split_points[group_offsets(split_points // target_bytes)[:-1]]
                    if target_bytes > 1
                    else split_points
                )
            ] = True
            # SentencePiece would treat a lone trailing space as an empty text.
            is_boundary[texts.offsets - 1] = False
        is_boundary[texts.offsets] = True
        segments = Ragged(texts.values, np.flatnonzero(is_boundary))
        text_offsets = np.searchsorted(segments.offsets, texts.offsets)
        is_continuation = np.ones(len(segments) + 1, bool)
        is_continuation[text_offsets] = False
        return segments, is_continuation[:-1], text_offsets

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return find_safe_split_points(data)


class SentencePieceEncoder(Encoder):
    """Encoder backed by a SentencePiece `.model` file."""

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        encode = self._model.encode
        adds_prefix_space = encode("a b") == encode("a") + encode("b")
        has_multiword_tokens = any(
            " " in piece.lstrip(" ") for piece in self.spellings()
        )
        self.splittable = adds_prefix_space and not has_multiword_tokens

    def encode(self, segments: Ragged, is_continuation: np.ndarray) -> Ragged:
        # SentencePiece prepends a space to every string, so strip it from continuation segments.
        strings = [
            text[skip:]
            for text, skip in zip(_to_strings(segments), is_continuation.tolist())
        ]
        return _to_ragged_ids(
            self._model.encode(strings, num_threads=1) if strings else []
        )

    def spellings(self) -> list[str]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [
            piece.replace(_WORD_BOUNDARY_MARKER, " ").replace("<0x0A>", "\n")
            for piece in pieces
        ]


class TokenizersEncoder(Encoder):
    """Encoder backed by a Hugging Face tokenizers `.json` file."""

    def __init__(self, model_bytes: bytes):
        self._model = tokenizer = tokenizers.Tokenizer.from_buffer(model_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.splittable = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                _SPLIT_SAFE_TOKEN.fullmatch(token.content) and not token.rstrip
                for token in added_tokens
            )
        )
        # A byte-level vocabulary represents each byte as one character.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)

    def encode(self, segments: Ragged, is_continuation: np.ndarray) -> Ragged:
        if not self.splittable:
            return self._encode_each(segments)
        # Each call costs as much as encoding several words, so merge segments across safe split points.
        boundaries = segments.offsets
        keep_boundary = ~np.isin(boundaries, self._cuts(segments.values))
        keep_boundary[group_offsets(boundaries // _STRING_BYTES)[:-1]] = True
        token_ids = self._encode_each(
            Ragged(segments.values, boundaries[keep_boundary])
        ).values
        return Ragged(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), boundaries
            ),
        )

    def spellings(self) -> list[str]:
        return [
            self._model.decode([token_id]) for token_id in range(len(self._token_bytes))
        ]

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Add byte-level split points: before a line feed, or a period or comma following a letter."""
        candidates = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == 0x0A)
        )
        prev_bytes = data[candidates]
        after_letter = ((prev_bytes | 0x20) >= ord("a")) & (
            (prev_bytes | 0x20) <= ord("z")
        )
        ends_line = (
            (data[candidates + 1] == 0x0A) & (prev_bytes > SPACE) & (prev_bytes < 0x7F)
        )
        split_points = np.append(
            find_safe_split_points(data), candidates[after_letter | ends_line] + 1
        )
        return np.sort(split_points, kind="stable")

    def _encode_each(self, segments: Ragged) -> Ragged:
        # Single-string batches limit the library to the one core allocated to the Spark task.
        encode = self._model.encode_batch_fast
        strings = _to_strings(segments)
        return _to_ragged_ids(
            [encode([text], add_special_tokens=False)[0].ids for text in strings]
        )


_ENCODERS = {".model": SentencePieceEncoder, ".json": TokenizersEncoder}


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a function that loads it on an executor."""
    file = Path(path)
    if file.suffix not in _ENCODERS:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(_ENCODERS)}: {path}"
        )
    encoder_cls = _ENCODERS[file.suffix]
    model_broadcast = spark.sparkContext.broadcast(file.read_bytes())
    return lambda: encoder_cls(model_broadcast.value)


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces in UTF-8 data that are guaranteed to follow a visible character.

    Non-ASCII whitespace and the word boundary marker all use lead bytes C2 or E1 to E3.
    """
    spaces = np.flatnonzero(data == SPACE)
    padded = np.concatenate([np.full(3, SPACE, np.uint8), data])
    prev_bytes = padded[2:][spaces]
    is_safe = (prev_bytes > SPACE) & (prev_bytes < 0x7F)
    multibyte = np.flatnonzero(prev_bytes >= 0x80)
    third_last = padded[spaces[multibyte]]
    second_last = padded[1:][spaces[multibyte]]
    is_safe[multibyte] = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    return spaces[is_safe]


def _to_strings(segments: Ragged) -> list[str]:
    return segments.to_binary().cast(pa.large_string()).to_pylist()


def _to_ragged_ids(rows: list[list[int]]) -> Ragged:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return Ragged(
        np.fromiter(chain.from_iterable(rows), np.uint32, offsets[-1]), offsets
    )
