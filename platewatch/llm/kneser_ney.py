"""A pair of interpolated Kneser-Ney bigram models that back off to shared counts.

For class c, the probability of word w given the previous word v is

    P_c(w | v) = max(n_c(v, w) - D, 0) / n_c(v) + gamma_c(v) * P_c(w)
    P_c(w)     = max(N_c(w) - D, 0) / N_c       + lambda_c * S(w)

where the continuation count N_c(w) is the number of distinct words preceding w (Kneser and Ney,
"Improved Backing-off for M-gram Language Modeling", 1995). Per-class counts are kept only for
discriminative n-grams, whose counts clearly separate the classes. All others, especially rare
ones, are fully discounted. The counts discounted from N in both classes are pooled into the
shared distribution S. The backoff weights gamma and lambda redistribute exactly the discounted
mass, so each model sums to one.
"""

from dataclasses import dataclass

import numpy as np

from platewatch.llm.arrays import Ragged
from platewatch.llm.words import ASCII_NON_ALPHANUMERIC, lower_ascii, split_words

DISCOUNT = 0.75

# The shared distribution hashes words into buckets to bound its size without dropping any word.
SHARED_HASH_BUCKETS = 1 << 20
_UNSEEN_COUNT = 0.01


@dataclass(frozen=True)
class ClassLookupTable:
    """Lookup table from sorted keys to one value per class: non-toxic and toxic."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the values for `keys`, returning zeros for missing keys."""
        positions = np.searchsorted(self.keys, keys)
        matched = np.flatnonzero(positions < len(self.keys))
        matched = matched[self.keys[positions[matched]] == keys[matched]]
        values = np.zeros((len(keys), 2))
        values[matched] = self.values[positions[matched]]
        return values


class ClassModels:
    """Kneser-Ney bigram models for the non-toxic and toxic classes.

    Built from the counts n of the discriminative `bigrams` and their `contexts`, the continuation
    counts N of the discriminative `unigrams`, the `totals` of N, and `shared_counts` per hash bucket.
    """

    def __init__(
        self,
        bigrams: ClassLookupTable,
        contexts: ClassLookupTable,
        unigrams: ClassLookupTable,
        totals: np.ndarray,
        shared_counts: np.ndarray,
    ):
        context_hashes = bigrams.keys >> 32
        discounted_probs = np.maximum(bigrams.values - DISCOUNT, 0) / np.maximum(
            contexts.get(context_hashes), 1
        )
        retained_mass = np.zeros((len(contexts.keys), 2))
        np.add.at(
            retained_mass,
            np.searchsorted(contexts.keys, context_hashes),
            discounted_probs,
        )
        self._bigrams = ClassLookupTable(bigrams.keys, discounted_probs)
        self._spent = ClassLookupTable(contexts.keys, retained_mass)

        discounted_probs = np.maximum(unigrams.values - DISCOUNT, 0) / np.maximum(
            totals, 1
        )
        self._words = ClassLookupTable(unigrams.keys, discounted_probs)
        self._lambda = 1 - discounted_probs.sum(axis=0)
        self._shared = (
            (shared_counts + _UNSEEN_COUNT) / (shared_counts + _UNSEEN_COUNT).sum()
        ).astype("f4")

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(w | v) for each bigram under both models."""
        word_hashes = bigrams & 0xFFFFFFFF
        backoff = (
            self._words.get(word_hashes)
            + self._lambda * self._shared[word_hashes % SHARED_HASH_BUCKETS, None]
        )
        return (
            self._bigrams.get(bigrams) + (1 - self._spent.get(bigrams >> 32)) * backoff
        )

    def log_likelihoods(self, texts: Ragged) -> list[np.ndarray]:
        """Return each text's mean word log probability per class, or 0 if it has no words."""
        bigrams = hash_bigrams(texts)
        text_indices = bigrams.rows()
        word_counts = np.maximum(bigrams.lengths, 1)
        log_probs = np.log(self.probabilities(bigrams.values))
        return [
            np.bincount(text_indices, column, len(texts)) / word_counts
            for column in log_probs.T
        ]


def hash_bigrams(texts: Ragged) -> Ragged:
    """Pack each word's 31-bit hash into an int64, with the previous word's in the upper 32 bits."""
    words = split_words(lower_ascii(texts), ASCII_NON_ALPHANUMERIC).fingerprints()
    hashes = (words.values >> 33).astype(np.int64)
    prev_hashes = np.append(0, hashes)
    prev_hashes[words.offsets] = 0
    return Ragged(prev_hashes[:-1] << 32 | hashes, words.offsets)
