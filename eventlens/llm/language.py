"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample using
FTRL-Proximal with elastic-net regularization (McMahan et al., 2013). In each epoch, several tasks start from the same
state and train on their own shard of examples, and their updates are averaged. Scores are then calibrated into
probabilities by temperature scaling on held-out examples (Guo et al., 2017).
"""

from __future__ import annotations

import math
import sys
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.llm.arrays import slice_batches
from eventlens.llm.corpus import make_sliced_arrow_udf, text_or_empty
from eventlens.operators.rows import repartition_for_explode, unique_column_name

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 25

_SLICE_BYTES = 2 << 20
_BLOCK_CHARS = 1 << 20
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SNIPPET_WORDS = (2, 6, 20)
_TRAINING_TASKS = 8
_CALIBRATION_TASKS = 2
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``examples_per_language`` caps the distinct documents sampled for each language."""

    examples_per_language: int = 1500
    feature_bits: int = 18
    epochs: int = 2
    rate: float = 2.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A linear classifier with one weight per hashed n-gram and language.

    There are at most ``MAX_WEIGHTS`` weights, and L1 regularization drives most of them to zero.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of the full text and their L2-normalized sublinear TF-IDF values."""
        features, counts = _ngram_counts(text, len(self.idf))
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[features]
        return features, values / math.sqrt(values @ values)

    def scores(self, text: str) -> np.ndarray:
        features, values = self.vector(text)
        return (values @ self.weights.take(features, axis=0)).astype(float)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = np.exp(_log_softmax(self.scores(text) / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model using only the ``text`` and ``lang`` columns. Rows with no label or no letters are ignored."""
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    num_features = 1 << config.feature_bits
    lang_counts = dict(
        sorted(
            valid_df.groupBy("lang")
            .count()
            .limit(MAX_WEIGHTS // num_features + 1)
            .collect()
        )
    )
    if len(lang_counts) * num_features > MAX_WEIGHTS:
        raise ValueError(
            f"there are more than {MAX_WEIGHTS // num_features} languages; lower feature_bits"
        )
    model = LanguageModel(
        tuple(lang_counts),
        np.ones(num_features, np.float32),
        np.zeros((num_features, len(lang_counts)), np.float32),
    )
    if not lang_counts:
        return model
    model = replace(
        model, idf=_compute_idf(valid_df, sum(lang_counts.values()), num_features)
    )
    examples_df = _sample_per_language(
        valid_df, lang_counts, config.examples_per_language
    )
    model = replace(
        model,
        weights=_train(
            examples_df.filter(F.col("task") < _TRAINING_TASKS), model, config
        ),
    )
    return replace(
        model,
        temperature=_calibrate_temperature(
            examples_df.filter(F.col("task") >= _TRAINING_TASKS), model
        ),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with the most probable ``lang`` of the full text and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model had no training data.
    Ties go to the language that sorts first. Predictions depend only on the text, so duplicates get identical results.
    An existing ``output_col`` is replaced and all other columns are preserved. Empty input yields no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.predict, texts.to_pylist()), result_type
        )

    return docs.withColumn(
        output_col,
        make_sliced_arrow_udf(
            predict, "struct<lang: string, score: double>", _SLICE_BYTES
        )(text_or_empty()),
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, that are classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model that had no training data cannot classify, so it
    only drops texts that contain no letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    temp_col = unique_column_name(docs, "language")
    is_allowed = F.col(temp_col)["lang"].isin(
        list(model.languages if languages is None else languages)
    )
    return (
        identify_language(docs, model, temp_col)
        .filter(is_allowed & (F.col(temp_col)["score"] >= min_score))
        .drop(temp_col)
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask of the code points that are letters or marks. Only the first four Unicode planes have letters."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[:0x40000] = [
        unicodedata.category(chr(code_point))[0] in "LM"
        for code_point in range(0x40000)
    ]
    return mask


def _ngram_counts(text: str, num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams and their counts, after lower-casing and collapsing word separators."""
    if len(text) > _BLOCK_CHARS:
        blocks = (
            _ngram_counts(text[start : start + _BLOCK_CHARS], num_features)
            for start in range(0, len(text), _BLOCK_CHARS)
        )
        totals = sum(
            np.bincount(features, counts, num_features) for features, counts in blocks
        )
        return np.flatnonzero(totals), totals[totals > 0]
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask().take(code_points)
    code_points = (code_points * in_word)[in_word | np.append(True, in_word[:-1])]
    hashes = [(code_points + 1) * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append(
            ((hashes[-1] ^ hashes[-1] >> 15)[:-1] + code_points[length:])
            * _HASH_MULTIPLIER
        )
    return np.unique(
        np.concatenate(hashes) >> (33 - num_features.bit_length()), return_counts=True
    )


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _compute_idf(df: DataFrame, num_docs: int, num_features: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_features, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            for text in batch["text"].to_pylist():
                doc_counts[_ngram_counts(text, num_features)[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "holders": doc_counts[doc_counts > 0],
            }
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_doc_frequencies, "feature long, holders long"
    )
    features, doc_counts = (
        partial_counts_df.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_frequencies = np.bincount(
        features.to_numpy(), doc_counts.to_numpy(), num_features
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language by hash, and assign each to a ``task`` in hash order."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    hashed_df = df.select(
        label.alias("label"),
        "text",
        F.pmod(F.xxhash64("text"), F.lit(2**52)).alias("draw"),
    )
    cutoffs = F.lit([1.25 * limit / count * 2**52 for count in lang_counts.values()])
    candidates_df = hashed_df.filter(F.col("draw") < cutoffs[F.col("label")]).distinct()
    ranked_df = candidates_df.withColumn(
        "number", F.row_number().over(Window.partitionBy("label").orderBy("draw")) - 1
    )
    task = F.col("number") % (_TRAINING_TASKS + _CALIBRATION_TASKS)
    # Sampled hashes are smaller for more common languages, so rehash them to get an unbiased training order.
    sort_key = F.xxhash64("draw").alias("draw")
    return materialize(
        ranked_df.filter(F.col("number") < limit).select(
            task.alias("task"), sort_key, "label", "text"
        )
    )


def _augment_with_snippets(
    examples: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, int]]:
    """Yield a few short snippets and the full text of each example, so the model is also calibrated on short texts."""
    for text, label in zip(examples["text"], examples["label"].to_pylist()):
        words = text.as_py().split()
        for length in _SNIPPET_WORDS:
            if length < len(words):
                start = zlib.crc32(text.as_buffer(), length) % (len(words) - length + 1)
                yield " ".join(words[start : start + length]), label
        yield text.as_py(), label


def _train(
    examples_df: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    """Train for all epochs and return the weights. The state holds FTRL's ``z`` and ``n`` accumulators per weight.

    Tasks correct largely the same errors, so their updates are averaged (McDonald et al., 2010). Summing them would
    overshoot.
    """
    sc = examples_df.sparkSession.sparkContext
    num_tasks = examples_df.select("task").distinct().count()
    broadcast_model = sc.broadcast(model)
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(config.epochs):
        broadcast_state = sc.broadcast(state)

        def train_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = shard.sort_by(
                [("draw", "ascending"), ("label", "ascending")]
            )
            initial_state = broadcast_state.value
            deltas = (
                _run_ftrl_updates(
                    sorted_shard, broadcast_model.value, initial_state, config
                )
                - initial_state
            ).ravel()
            return pa.table(
                {
                    "cell": np.flatnonzero(deltas),
                    "gain": deltas[deltas != 0].astype(float),
                }
            )

        # Decimal sums keep the model independent of the order in which tasks finish.
        exact_sum = F.sum(F.col("gain").cast("decimal(18, 8)")).cast("float")
        updates_df = (
            examples_df.groupBy("task")
            .applyInArrow(train_shard, "cell long, gain double")
            .groupBy("cell")
            .agg(exact_sum)
        )
        indices, deltas = updates_df.toArrow().columns
        state.ravel()[indices.to_numpy()] += deltas.to_numpy() / num_tasks
        broadcast_state.unpersist()
    return _compute_ftrl_weights(*state, config)


def _run_ftrl_updates(
    examples: pa.Table, model: LanguageModel, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    z_acc, n_acc = state = state.copy()
    for text, label in _augment_with_snippets(examples):
        features, values = model.vector(text)
        z, n = z_acc[features], n_acc[features]
        weights = _compute_ftrl_weights(z, n, config)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n_acc[features] = new_n = n + gradient**2
        z_acc[features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / config.rate * weights
        )
    return state


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return the weights that minimize the regularized loss so far. A weight is exactly zero where ``|z| <= l1``.

    ``z`` is FTRL's adjusted gradient sum and ``n`` is its sum of squared gradients.
    """
    quadratic_coef = (config.smoothing + np.sqrt(n)) / config.rate + config.l2
    return (np.clip(z, -config.l1, config.l1) - z) / quadratic_coef


def _calibrate_temperature(examples_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples or fewer than two languages.

    Platt's soft targets prevent overconfidence when every example is classified correctly.
    """
    broadcast_model = examples_df.sparkSession.sparkContext.broadcast(model)
    num_examples = examples_df.count()

    def compute_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURES))
        for text, label in (
            example for batch in batches for example in _augment_with_snippets(batch)
        ):
            log_probs = _log_softmax(
                broadcast_model.value.scores(text) / _TEMPERATURES[:, None]
            )
            losses -= (num_examples + 1) * log_probs[:, label] + log_probs.mean(axis=1)
        yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    if not num_examples or len(model.languages) < 2:
        return 1.0
    losses_df = repartition_for_explode(examples_df, "draw").mapInArrow(
        compute_losses, "temperature double, loss double"
    )
    return min(
        losses_df.groupBy("temperature").sum("loss").collect(),
        key=lambda row: row[::-1],
    ).temperature
