"""Language identification with a small byte-level convolutional network.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths,
max-pools each filter's activations, and outputs probabilities through a softmax layer (Kim,
"Convolutional Neural Networks for Sentence Classification", 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged, concat_ranges
from platewatch.llm.frames import Columns, annotate, text_bytes, valid_utf8_text
from platewatch.llm.words import lower_ascii

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_WINDOW_BYTES = 128
_EMBEDDING_DIM = 8
_FILTER_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)

# All filters share one matrix sized for the widest; this mask selects each filter's active weights.
_FILTER_MASK = np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_DIM)[
    :, None
] < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)

_WINDOWS_PER_BATCH = 32
_EXCERPT_BYTES = 1024
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: its ordered language labels and network weights."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return language probabilities per text, averaged over its windows weighted by letter count."""
        texts = lower_ascii(texts)
        window_counts = -(-texts.lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = texts.offsets[text_indices] + _WINDOW_BYTES * concat_ranges(
            0, window_counts
        )
        windows = _extract_padded_windows(
            _sliding_windows(texts), starts, texts.offsets[text_indices + 1] - starts
        )

        window_probs = np.empty((len(windows), len(self.languages)))
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            window_probs[batch] = self._classify(
                self._convolve(windows[batch])[1].max(axis=0)
            )
        weights = np.count_nonzero(windows >= ord("a"), axis=1) + 1e-3
        totals = np.zeros((len(texts), len(self.languages)))
        np.add.at(totals, text_indices, window_probs * weights[:, None])
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in `weights`."""
        patches, activations = self._convolve(windows)
        pooled = activations.max(axis=0)
        example_indices = np.arange(len(labels))
        logits_grad = self._classify(pooled)
        logits_grad[example_indices, labels] -= 1
        logits_grad /= len(labels)

        # Max pooling backpropagates only to the patch with each filter's highest activation.
        pooled_grad = logits_grad @ self.output.T
        argmax_patches = patches[activations.argmax(axis=0), example_indices[:, None]]
        inputs = self.embedding[argmax_patches].reshape(*pooled.shape, -1)
        embedding_grad = np.zeros_like(self.embedding)
        inputs_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        for dimension, column in enumerate(inputs_grad.T):
            embedding_grad[:, dimension] = np.bincount(
                argmax_patches.ravel(), column, len(embedding_grad)
            )
        filters_grad = np.einsum("nfk,nf->kf", inputs, pooled_grad) * _FILTER_MASK
        return [
            embedding_grad,
            filters_grad,
            pooled.T @ logits_grad,
            logits_grad.sum(axis=0),
        ]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.output, self.bias]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and filter activations, indexed by position and window."""
        patches = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).transpose(
            1, 0, 2
        )
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (inputs @ self.filters).reshape(_WINDOW_BYTES, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 20_000,
    steps: int = 1000,
    seed: int = 0,
) -> LanguageModel:
    """Train the classifier on `text` and `lang`, skipping rows with a null label or no letters.

    Uses a hash-based sample of at most `max_documents`, stratified evenly by language, and takes
    a 1 KiB excerpt from each document at a hash-derived offset. Training is deterministic for the
    same input rows. If no rows are usable, the model has no languages.
    """
    excerpts, lang_codes = _training_sample(labelled_docs, max_documents)
    languages, labels = np.unique(lang_codes, return_inverse=True)
    rng = np.random.default_rng(seed)

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    model = LanguageModel(
        languages.tolist(),
        embedding=init_weights(0.5, 256, _EMBEDDING_DIM),
        filters=init_weights(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        output=init_weights(0.05, _FILTER_MASK.shape[1], len(languages)),
        bias=init_weights(0, len(languages)),
    )
    if len(languages) > 1:
        _train_with_adam(model, lower_ascii(excerpts), labels, steps, rng)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full `text`.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model has no
    languages. Ties resolve to the first language. Preserves all rows and other columns, with no shuffle.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(batches: Iterator[Ragged]) -> Iterator[Columns]:
        for probabilities in map(model.probabilities, batches):
            predicted_indices = probabilities.argmax(axis=1).tolist()
            yield [
                model.languages[index] for index in predicted_indices
            ], probabilities.max(axis=1)

    return annotate(docs, "lang_pred string, score double", predict).withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.round("score", 6)).otherwise(0.0),
        }
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents scoring at least `min_score` for a known language, preserving the input schema.

    If the model has no languages, only documents without letters are dropped.
    """
    if not model.languages:
        return docs.where(_has_letter())
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return predictions.where(is_known_language).select("row.*")


def _has_letter() -> Column:
    return valid_utf8_text().rlike(r"\p{L}")


def _training_sample(
    labelled_docs: DataFrame, max_documents: int
) -> tuple[Ragged, np.ndarray]:
    lang = F.col("lang")
    text = F.col("text")
    sample_key = F.col("draw")
    valid_docs = labelled_docs.where(lang.isNotNull() & _has_letter())
    valid_docs = valid_docs.select(lang.cast("string"), text_bytes())
    lang_counts = valid_docs.groupBy(lang).count().limit(MAX_LANGUAGES + 1).toArrow()
    if lang_counts.num_rows > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    docs_per_language = max_documents / max(lang_counts.num_rows, 1)
    excerpt_start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _EXCERPT_BYTES + 1, F.lit(1)))
        + 1
    )
    sample = (
        valid_docs.join(
            F.broadcast(labelled_docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64(text), 1) / 2.0**63 * F.col("count")
        )
        .where(sample_key <= docs_per_language)
        .select(
            sample_key,
            lang,
            F.substring(text, excerpt_start, F.lit(_EXCERPT_BYTES)).alias("text"),
        )
        .distinct()
        .orderBy(sample_key, lang)
        .limit(max_documents)
        .toArrow()
    )
    return (
        Ragged.from_binary(sample["text"].combine_chunks()),
        sample["lang"].to_numpy(),
    )


def _train_with_adam(
    model: LanguageModel,
    texts: Ragged,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train with Adam and learning rate decay. Half the windows are truncated to mimic short texts."""
    windows = _sliding_windows(texts)
    lengths = texts.lengths
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(texts), size=2 * _WINDOWS_PER_BATCH)
        crop_offsets = rng.integers(
            np.maximum(lengths[text_indices] - _WINDOW_BYTES, 0) + 1
        )
        sizes = np.minimum(
            lengths[text_indices] - crop_offsets,
            rng.integers(8, 2 * _WINDOW_BYTES, len(text_indices)),
        )
        batch = _extract_padded_windows(
            windows, texts.offsets[text_indices] + crop_offsets, sizes
        )

        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = model.gradients(batch, labels[text_indices])
        for weights, gradient, first_moment, second_moment in zip(
            model.weights, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)


def _sliding_windows(texts: Ragged) -> np.ndarray:
    """Return a view of the window at each byte offset, extended to fit filters at the last position."""
    width = _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    return sliding_window_view(
        np.append(texts.values, np.zeros(width, np.uint8)), width
    )


def _extract_padded_windows(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Copy the windows at `starts`, zero-padding each beyond its length in `sizes`."""
    return windows[starts] * (np.arange(windows.shape[1]) < sizes[:, None])
