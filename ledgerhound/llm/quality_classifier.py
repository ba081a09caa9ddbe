"""Document quality classifier using pooled random-indexing vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, isnotnull, lit, xxhash64

from ledgerhound.llm import arrays, blocks, descent, random_indexing
from ledgerhound.llm.documents import bounded_sample

HIDDEN_UNITS = 32
STEPS = 2000
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4
# Hold out every fifth labelled row for temperature calibration.
CALIBRATION_STRIDE = 5
TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class QualityModel:
    """Self-contained, picklable scoring model of about 4 MB, regardless of corpus size."""

    word_vectors: np.ndarray
    network: SimpleNamespace
    temperature: float

    def probabilities(self, block: pa.Array) -> np.ndarray:
        _, logits = _forward(
            self.network, random_indexing.pool_features(self.word_vectors, block)
        )
        return _sigmoid(logits / self.temperature).round(9)


def train(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all of `docs`, then train the network on a sample of the labelled documents.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Up to `max_training_rows` rows are
    sampled by a seeded hash, and only their pooled vectors are collected to the driver. Other label
    values, null ids and labels without a document are ignored. Rows are deduplicated, and conflicting
    labels for an id are averaged. If all labels agree, the model always predicts that label; with no
    labels, it always predicts good.
    """
    vectors = random_indexing.learn_word_vectors(docs, seed)
    features, targets = _sample_training_data(
        docs, labels, vectors, max_training_rows, seed
    )
    if len(set(targets)) < 2:
        return QualityModel(
            vectors,
            _constant_network(features.shape[1], min(targets, default=1.0)),
            1.0,
        )
    is_holdout = np.zeros(len(targets), bool)
    for class_mask in (targets < 0.5, targets >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
        ] = True
    network = fit_network(features[~is_holdout], targets[~is_holdout], seed)
    _, logits = _forward(network, features[is_holdout])
    return QualityModel(vectors, network, fit_temperature(logits, targets[is_holdout]))


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Add `score`, the probability that the full `text` is good, and `predicted`, 1 if `score >= threshold`.

    Scores depend only on the text, so duplicate rows score the same. Null text is treated as
    empty. The new columns replace any of the same name, and no shuffle is required.
    """
    score_udf = blocks.block_udf(
        lambda block: pa.array(model.probabilities(block)), "double"
    )
    return docs.withColumn("score", score_udf("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    num_features = random_indexing.pool_features(vectors, pa.array([""])).shape[1]

    def featurize(block: pa.Array) -> pa.Array:
        return arrays.to_binary(
            random_indexing.pool_features(vectors, block).ravel(),
            num_features * np.arange(len(block) + 1),
        )

    hash_cols = [lit(seed), "doc_id"]
    valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("target")),
        max_rows,
        *hash_cols,
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = labelled.select(
        "doc_id",
        "target",
        blocks.block_udf(featurize, "binary")("text").alias("features"),
    )
    sample = (
        examples.distinct()
        .orderBy(xxhash64(*hash_cols), "features")
        .limit(max_rows)
        .toArrow()
    )
    features, _ = arrays.from_binary(sample["features"], np.float32)
    return (
        features.reshape(-1, num_features).astype(np.float64),
        sample["target"].to_numpy(),
    )


def _layer_shapes(num_features: int) -> descent.Shapes:
    return {
        "first": (num_features, HIDDEN_UNITS),
        "first_bias": (HIDDEN_UNITS,),
        "second": (HIDDEN_UNITS,),
        "bias": (1,),
    }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _forward(
    network: SimpleNamespace, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ network.first + network.first_bias, 0)
    return hidden, hidden @ network.second + network.bias


def _constant_network(num_features: int, probability: float) -> SimpleNamespace:
    network = descent.named_views(
        np.zeros(descent.weight_count(_layer_shapes(num_features))),
        _layer_shapes(num_features),
    )
    network.bias[0] = np.log((probability + 1e-12) / (1 - probability + 1e-12))
    return network


def fit_network(
    features: np.ndarray, targets: np.ndarray, seed: int
) -> SimpleNamespace:
    """Train a ReLU network on random mini-batches to minimise cross-entropy."""
    rng = np.random.default_rng(seed)
    shapes = _layer_shapes(features.shape[1])
    weights = rng.normal(0, 0.2, descent.weight_count(shapes))
    gradient = np.zeros_like(weights)
    network = descent.named_views(weights, shapes)
    grads = descent.named_views(gradient, shapes)
    optimizer = descent.Adam(weights, LEARNING_RATE)
    for step, batch in enumerate(rng.integers(len(targets), size=(STEPS, BATCH_ROWS))):
        hidden, logits = _forward(network, features[batch])
        error = (_sigmoid(logits) - targets[batch]) / BATCH_ROWS
        hidden_error = np.outer(error, network.second) * (hidden > 0)
        grads.second[:], grads.bias[:] = error @ hidden, error.sum()
        grads.first[:], grads.first_bias[:] = features[
            batch
        ].T @ hidden_error, hidden_error.sum(axis=0)
        optimizer.rate = LEARNING_RATE * (1 - step / STEPS)
        optimizer.step(gradient + WEIGHT_DECAY * weights)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for the logits (Guo et al., 2017), or 1 if there are no targets.

    As in Platt scaling, the targets are smoothed with one pseudo-count of error per class, so that
    perfectly separated examples don't produce overconfident probabilities.
    """
    if not len(targets):
        return 1.0
    positives = targets.sum()
    negatives = (1 - targets).sum()
    smoothed = targets * (positives + 1) / (positives + 2) + (1 - targets) / (
        negatives + 2
    )
    scaled_logits = logits / TEMPERATURES[:, None]
    return float(
        TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - smoothed * scaled_logits).sum(axis=1)
            )
        ]
    )
