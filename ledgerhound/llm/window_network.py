"""A small neural network that predicts a masked token from its left and right context.

Context embeddings are concatenated and passed through one hidden layer. The output is factorised:
tokens are arranged in a cube and predicted one coordinate at a time (after Li et al., "LightRNN", 2016),
so a normalised prediction over 4,096 tokens costs three 16-way classifications. Each uses the corpus
frequencies as a prior, and the network learns how the context adjusts them.

A logit `x` scales the prior by `(1 + x / 256) ** 256`. This approximates `exp(x)` and is several
times cheaper on CPUs for which NumPy has no vectorised exponential.
"""

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np

from ledgerhound.llm import descent

CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
EMBEDDING, HIDDEN = 8, 32
SIDE, AXES = 16, 3
NUM_TOKENS = SIDE**AXES
COORDINATES = np.arange(NUM_TOKENS)[:, None] // SIDE ** np.arange(AXES) % SIDE
# The output vocabulary is one cube. The input vocabulary is two: words, then word pieces starting at this ID.
FIRST_PIECE_ID = NUM_TOKENS
# Padding token for both ends of a text. It is never a prediction target.
BOUNDARY_ID = FIRST_PIECE_ID + NUM_TOKENS
LAYER_SHAPES = {
    "embeddings": (BOUNDARY_ID + 1, EMBEDDING),
    "hidden": (len(CONTEXT_OFFSETS) * EMBEDDING, HIDDEN),
    "hidden_bias": (HIDDEN,),
    "output": (HIDDEN, AXES * SIDE),
}
SQUARINGS = 8
# Bounding the output weights keeps the approximate exponential from overflowing or underflowing float32.
MAX_OUTPUT_WEIGHT = 48 / HIDDEN
# Sized so that a batch's activations fit in the CPU cache.
POSITIONS_PER_BATCH = 512
# Indices of each token's embedding in the flattened embedding table, viewed as pairs of floats.
EMBEDDING_PAIRS = np.arange((BOUNDARY_ID + 1) * EMBEDDING // 2).reshape(
    BOUNDARY_ID + 1, -1
)


def compute_prior(counts: np.ndarray) -> np.ndarray:
    """Return per-axis frequencies conditioned on earlier coordinates, with one row per line along the cube's last axis."""
    prior_rows = np.arange(NUM_TOKENS // SIDE)
    conditionals = []
    for axis in range(AXES):
        joint = counts.reshape(-1, SIDE, SIDE**axis).sum(axis=0).T
        conditionals.append(
            (joint / np.maximum(joint.sum(axis=1, keepdims=True), 1))[
                prior_rows % SIDE**axis
            ]
        )
    return np.hstack(conditionals).astype(np.float32, order="C")


def initial_weights(seed: int) -> np.ndarray:
    """Return random weights with a zeroed output layer, so the untrained network predicts the prior."""
    weights = (
        np.random.default_rng(seed)
        .normal(0, 0.2, descent.weight_count(LAYER_SHAPES))
        .astype(np.float32)
    )
    descent.named_views(weights, LAYER_SHAPES).output[:] = 0
    return weights


def _gather_context(tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
    window_starts = positions - CONTEXT_RADIUS
    return np.column_stack(
        [
            tokens[CONTEXT_RADIUS + offset :].take(window_starts)
            for offset in CONTEXT_OFFSETS
        ]
    )


def _forward(
    layers: SimpleNamespace, prior: np.ndarray, context: np.ndarray, targets: np.ndarray
) -> Iterator[tuple]:
    """Run the forward pass, yielding each batch's slice and activations, which the caller may overwrite.

    Each position has one vector of unnormalised `scores` per axis. NumPy broadcasts slowly over short
    rows, so operands are expanded to the same shape in advance.
    """
    batch_size = min(len(targets), POSITIONS_PER_BATCH)
    targets = targets % NUM_TOKENS
    biases = layers.hidden_bias[None].repeat(batch_size, axis=0)
    output = layers.output / 2**SQUARINGS
    score_offsets = np.arange(0, batch_size * AXES * SIDE, SIDE)
    ones = np.ones(SIDE, output.dtype)
    prior_rows = targets % len(prior)
    for start in range(0, len(targets), POSITIONS_PER_BATCH):
        batch = slice(start, start + POSITIONS_PER_BATCH)
        inputs = layers.embeddings.take(context[batch], axis=0).reshape(
            -1, len(layers.hidden)
        )
        hidden = inputs @ layers.hidden
        hidden += biases[: len(hidden)]
        np.tanh(hidden, out=hidden)
        bases = hidden @ output
        bases += 1
        scores = bases * bases
        for _ in range(SQUARINGS - 1):
            scores *= scores
        scores *= prior.take(prior_rows[batch], axis=0)
        totals = scores.reshape(-1, SIDE) @ ones
        target_idx = (
            score_offsets[: len(totals)]
            + COORDINATES.take(targets[batch], axis=0).ravel()
        )
        yield batch, inputs, hidden, bases, scores, target_idx, totals


def log_probabilities(
    layers: SimpleNamespace,
    prior: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the natural log probability of the token at each position, given its context."""
    probabilities = np.empty((len(positions), AXES))
    for batch, *_, scores, target_idx, totals in _forward(
        layers, prior, _gather_context(tokens, positions), tokens.take(positions)
    ):
        probabilities[batch] = (scores.take(target_idx) / totals).reshape(-1, AXES)
    return np.log(math.prod(probabilities.T))


def gradient(
    layers: SimpleNamespace,
    prior: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the summed negative `log_probabilities`, in the same layout as the weights."""
    flat_grad = np.zeros(descent.weight_count(LAYER_SHAPES), layers.output.dtype)
    grads = descent.named_views(flat_grad, LAYER_SHAPES)
    context = _gather_context(tokens, positions)
    output_weights_t = layers.output.T.copy()
    hidden_weights_t = layers.hidden.T.copy()
    ones = np.ones(POSITIONS_PER_BATCH, flat_grad.dtype)
    # View the embedding gradients as complex numbers to scatter-add two floats at a time.
    pair_dtype = np.result_type(flat_grad, np.complex64)
    embedding_grad_pairs = grads.embeddings.view(pair_dtype).ravel()
    for batch, inputs, hidden, bases, logit_grad, target_idx, totals in _forward(
        layers, prior, context, tokens.take(positions)
    ):
        np.subtract.at(logit_grad.ravel(), target_idx, totals)
        bases *= totals.repeat(SIDE).reshape(bases.shape)
        logit_grad /= bases
        grads.output += hidden.T @ logit_grad
        hidden_grad = logit_grad @ output_weights_t
        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads.hidden += inputs.T @ hidden_grad
        grads.hidden_bias += ones[: len(hidden)] @ hidden_grad
        input_grad_pairs = (hidden_grad @ hidden_weights_t).view(pair_dtype)
        np.add.at(
            embedding_grad_pairs,
            EMBEDDING_PAIRS.take(context[batch], axis=0).ravel(),
            input_grad_pairs.ravel(),
        )
    return flat_grad
