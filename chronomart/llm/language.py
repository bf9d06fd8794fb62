"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded sample by
FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013), whose L1 penalty leaves most
of them zero. The softmax temperature is then calibrated on a held-out part of the sample.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chronomart.llm.ngrams import bucket_counts, char_ngrams
from chronomart.llm.texts import each, per_text, share, utf8, with_struct_fields
from chronomart.llm.training import (
    Example,
    SampleLimits,
    softmax,
    sampling_columns,
    collect_training_sample,
)

UNDETERMINED = "und"

# Every nth example of each language is held out for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageSettings:
    """Model hyperparameters. A model has at most 2**`hash_bits` weights per language, regardless of corpus size."""

    longest_ngram: int = 3
    hash_bits: int = 18
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    sample: SampleLimits = SampleLimits()

    def ngram_counts(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        padded = f" {text.decode(errors='replace').lower()} "
        return bucket_counts(char_ngrams(padded, 1, self.longest_ngram), self.hash_bits)


@dataclass(frozen=True)
class TfIdf:
    settings: LanguageSettings
    idf: np.ndarray

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets and values of a text's L2-normalised TF-IDF vector, using sublinear term frequencies."""
        buckets, counts = self.settings.ngram_counts(text)
        values = (1 + np.log(counts)) * self.idf[buckets]
        return buckets, values / np.sqrt(np.square(values).sum())


@dataclass(frozen=True)
class LanguageModel:
    """A sparse linear language classifier.

    `weights` has a row for each bucket with a non-zero weight. `row_of` maps all other buckets to the all-zero row 0.
    """

    languages: Sequence[str]
    features: TfIdf
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: bytes) -> np.ndarray:
        buckets, values = self.features.vector(text)
        return (values @ self.weights.take(self.row_of[buckets], axis=0)).astype(
            np.float64
        )

    def predict(self, text: bytes) -> tuple[str, float]:
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    settings: LanguageSettings | None = None,
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. If there are none, the model has no languages."""
    settings = settings or LanguageSettings()
    label = col(label_column).cast("string")
    valid_docs = docs.filter(label.isNotNull() & col(text_column).rlike(r"\p{L}"))
    labelled = valid_docs.select(label.alias("label"), *sampling_columns(text_column))
    training, calibration = _split(
        collect_training_sample(valid_docs, text_column, labelled, settings.sample)
    )
    languages = sorted({example.label for example in training})

    features = TfIdf(
        settings,
        _inverse_document_frequencies(valid_docs.select(utf8(text_column)), settings),
    )
    buckets, weights = _fit_ftrl(training, languages, features)
    bucket_to_row = np.zeros(len(features.idf), np.int32)
    bucket_to_row[buckets] = np.arange(1, len(buckets) + 1)
    model = LanguageModel(
        languages, features, bucket_to_row, np.insert(weights, 0, 0, axis=0)
    )
    return (
        replace(model, temperature=_calibrate_temperature(model, calibration))
        if calibration
        else model
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, using only each row's full text and no shuffle.

    Texts that are null or contain no letters get 'und' and 0, as do all texts if the model has no languages. Ties
    go to the language that sorts first. All rows are kept, and existing columns with these names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = per_text(
        lambda text: broadcast_model.value.predict(text),
        "lang_pred string, score double",
        text_column,
    )
    return with_struct_fields(docs, prediction)


def _split(sample: Sequence[Example]) -> tuple[list[Example], list[Example]]:
    training = []
    calibration = []
    label_counts = Counter()
    for example in sample:
        label_counts[example.label] += 1
        (
            training
            if label_counts[example.label] % CALIBRATION_STRIDE
            else calibration
        ).append(example)
    return training, calibration


def _inverse_document_frequencies(
    texts: DataFrame, settings: LanguageSettings
) -> np.ndarray:
    """Compute the IDF per bucket. Each task counts into a fixed-size array with an extra last slot for total docs."""
    n_slots = (1 << settings.hash_bits) + 1

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(n_slots, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in each(batch[0]):
                doc_counts[settings.ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {
                "place": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = texts.mapInArrow(count_documents, "place bigint, documents bigint")
    totals = (
        partial_counts.groupBy("place")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(n_slots)
    doc_counts[totals["place"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _fit_ftrl(
    examples: Sequence[Example], languages: Sequence[str], features: TfIdf
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the buckets with a non-zero weight, and their weights per language."""
    settings = features.settings
    linear_acc, grad_sq_sum = np.zeros(
        (2, len(features.idf), len(languages)), np.float32
    )

    def compute_weights(buckets: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the elastic-net penalty."""
        quadratic = (
            settings.smoothing + np.sqrt(grad_sq_sum[buckets])
        ) / settings.learning_rate + settings.l2
        return (
            np.clip(linear_acc[buckets], -settings.l1, settings.l1)
            - linear_acc[buckets]
        ) / quadratic

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for text, label, _ in (
            examples[index] for index in rng.permutation(len(examples))
        ):
            buckets, values = features.vector(text)
            weights = compute_weights(buckets)
            old_sq_sum = grad_sq_sum[buckets]
            error = softmax(values @ weights)
            error[languages.index(label)] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[buckets] = new_sq_sum = old_sq_sum + np.square(gradient)
            linear_acc[buckets] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
                / settings.learning_rate
                * weights
            )
    nonzero_buckets = np.flatnonzero((np.abs(linear_acc) > settings.l1).any(axis=1))
    return nonzero_buckets, compute_weights(nonzero_buckets)


def _calibrate_temperature(model: LanguageModel, examples: Sequence[Example]) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing keeps it above zero when every example is classified correctly.
    """
    logits = np.array([model.logits(example.text) for example in examples])
    one_hot = np.array(
        [
            [example.label == language for language in model.languages]
            for example in examples
        ]
    )
    targets = (one_hot * len(examples) + 1 / len(model.languages)) / (len(examples) + 1)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(TEMPERATURES, key=log_loss))
