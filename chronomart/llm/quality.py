"""A quality classifier based on supervised subword embeddings.

Word unigrams, word bigrams and character n-grams are hashed into an embedding table. A document's embeddings are
mean-pooled and fed to a softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017).
Both layers are trained with stochastic gradient descent (SGD) on a bounded sample. Case and punctuation are
preserved because they are strong quality signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chronomart.llm.ngrams import (
    HASH_MULTIPLIER,
    STRETCH_CHARS,
    bucket_counts,
    hash_to_bucket,
    char_ngrams,
    extend,
)
from chronomart.llm.texts import per_text, share, words
from chronomart.llm.training import (
    Example,
    SampleLimits,
    softmax,
    sampling_columns,
    collect_training_sample,
)

# Shared by all bigrams of two identical words, so repetition is detected even for words not seen in training.
REPEATED_WORD_HASH = np.uint32(0)
EMPTY_HASHES = np.empty(0, np.uint32)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the classifier. The model has 2**`hash_bits` embeddings regardless of corpus size.

    Training runs for `epochs` epochs, or more if needed to reach `least_steps` SGD steps.
    """

    shortest_ngram: int = 2
    longest_ngram: int = 4
    hash_bits: int = 18
    dimensions: int = 8
    learning_rate: float = 0.1
    vector_rate: float = 2.0
    epochs: int = 2
    least_steps: int = 2_000
    sample: SampleLimits = SampleLimits()

    def ngrams(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hashes of a text's character and word n-grams in chunks."""
        char_hashes = char_ngrams(
            f" {text.decode(errors='replace')} ",
            self.shortest_ngram,
            self.longest_ngram,
        )
        return map(
            np.concatenate,
            zip_longest(char_hashes, _word_ngrams(text), fillvalue=EMPTY_HASHES),
        )


@dataclass(frozen=True)
class QualityModel:
    settings: QualitySettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability of label 1."""
        margin_sum, num_ngrams = 0.0, 0
        for hashes in self.settings.ngrams(text):
            margin_sum += self._leads.take(
                hash_to_bucket(hashes, self.settings.hash_bits)
            ).sum(dtype=np.float64)
            num_ngrams += len(hashes)
        return float(
            softmax(self.bias + np.array([0, margin_sum / max(num_ngrams, 1)]))[1]
        )

    @cached_property
    def _leads(self) -> np.ndarray:
        """Each embedding's logit margin for label 1. The output layer is linear, so it can run before pooling."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    settings: QualitySettings | None = None,
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels`, joined by id.

    Other label values, null ids and labels with no matching document are ignored. A document with both labels
    counts once for each. With no training examples, the model scores every text 0.5.
    """
    settings = settings or QualitySettings()
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    doc_metadata = docs.select(
        col(id_column).alias("id"), *sampling_columns(text_column)
    )
    labelled = doc_metadata.join(
        doc_labels.filter(col("label").isin(0, 1)).distinct(), "id"
    )
    return _descend(
        collect_training_sample(docs, text_column, labelled, settings.sample), settings
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= `threshold`, else 0).

    The score depends only on the full text and needs no shuffle. Null text is scored as an empty string. All rows
    are preserved, and existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", _score(docs, model, text_column))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with their columns unchanged."""
    return docs.filter(_score(docs, model, text_column) >= threshold)


def _score(docs: DataFrame, model: QualityModel, text_column: str) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return per_text(
        lambda text: broadcast_model.value.score(text), "double", text_column
    )


def _word_ngrams(text: bytes) -> Iterator[np.ndarray]:
    unigrams = np.fromiter(map(crc32, words(text)), np.uint32) * HASH_MULTIPLIER
    for start in range(0, len(unigrams), STRETCH_CHARS):
        chunk = unigrams[start : start + STRETCH_CHARS + 1]
        bigrams = np.where(
            chunk[:-1] == chunk[1:], REPEATED_WORD_HASH, extend(chunk[:-1], chunk[1:])
        )
        yield np.concatenate([chunk[:STRETCH_CHARS], bigrams])


def _descend(examples: Sequence[Example], settings: QualitySettings) -> QualityModel:
    """Train with SGD, using one example per step and a learning rate that decays linearly to zero.

    Updates are normalised so that the change in a text's mean embedding is independent of its number of n-grams.
    Otherwise, a learning rate tuned for long texts would let a single short text destabilise the embeddings.
    """
    rng = np.random.default_rng(0)
    vectors = (
        rng.random((1 << settings.hash_bits, settings.dimensions), np.float32) - 0.5
    ) / settings.dimensions
    weights = np.zeros((settings.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(settings.epochs, -(-settings.least_steps // max(len(examples), 1)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, (text, label, _) in enumerate(examples[index] for index in order):
        buckets, counts = bucket_counts(settings.ngrams(text), settings.hash_bits)
        freqs = counts / counts.sum()
        embeddings = vectors.take(buckets, axis=0)
        mean_embedding = freqs @ embeddings
        error = softmax(mean_embedding @ weights + bias)
        error[label] -= 1
        error *= 1 - step / len(order)
        vectors[buckets] = embeddings - np.outer(
            freqs / (freqs @ freqs), settings.vector_rate * (weights @ error)
        )
        weights -= settings.learning_rate * np.outer(mean_embedding, error)
        bias -= settings.learning_rate * error
    # Classes may have been downsampled at different rates, so correct the bias to match the corpus class priors.
    for label, sample_weight in {
        example.label: example.stands_for for example in examples
    }.items():
        bias[label] += np.log(sample_weight)
    return QualityModel(settings, vectors, weights, bias)
