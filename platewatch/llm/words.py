"""Word splitting and fingerprinting for batches of UTF-8 texts."""

from dataclasses import dataclass

import numpy as np

from platewatch.llm.arrays import (
    Ragged,
    leading_bytes,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The byte ranges of words in `data`; text i has words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Words":
        offsets = lengths_to_offsets(mask)[self.offsets]
        return Words(self.data, self.starts[mask], self.stops[mask], offsets)

    def fingerprints(self) -> Ragged:
        """Return one row per text containing a 64-bit hash of each word."""
        blocks = uint64_windows(self.data)
        lengths = self.stops - self.starts
        hashes = mix64(leading_bytes(blocks[self.starts], lengths) ^ mix64(lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        if len(long_word_idx):
            n_tail_blocks = (lengths[long_word_idx] - 1) // 8
            word_idx = np.repeat(long_word_idx, n_tail_blocks)
            byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
            tail_blocks = leading_bytes(
                blocks[self.starts[word_idx] + byte_offsets],
                lengths[word_idx] - byte_offsets,
            )
            hashes[long_word_idx] += np.add.reduceat(
                mix64(tail_blocks ^ mix64(~byte_offsets)),
                lengths_to_offsets(n_tail_blocks)[:-1],
            )
        return Ragged(hashes, self.offsets)

    def spaced(self) -> Ragged:
        """Return one row per word containing its bytes and a trailing space."""
        padded = np.append(self.data, np.uint8(SPACE))
        lengths = self.stops - self.starts + 1
        words = Ragged(
            padded[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )
        words.values[words.offsets[1:] - 1] = SPACE
        return words


def split_words(texts: Ragged, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words, the maximal runs of characters not in the ASCII `separators`."""
    is_word_byte = bytes(code not in separators for code in range(256))
    mask = np.frombuffer(texts.values.tobytes().translate(is_word_byte), bool)
    starts, stops = Ragged(mask, texts.offsets).runs()
    return Words(texts.values, starts, stops, np.searchsorted(starts, texts.offsets))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )
