"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

A `window_network` predicts each word from its left and right context, and a document's score is
the sum of those log-probabilities. The most frequent words in the corpus have their own tokens.
Any other word is encoded as its shape followed by its `word_pieces`, so no "unknown" token is needed.
A second network predicts the pieces, and both networks use them as context. A token is masked together with
the rest of its word (Kauf and Ivanova, 2023), so the product over the pieces is a valid word probability.
This is interpolated with the word's probability in the `lexicon` (as in Bengio et al., 2003), because a
small network cannot memorise which of millions of spellings are words.

The model is trained on every word in the corpus by federated averaging (McMahan et al.,
2017): each task trains a copy of the weights on its partition, and Spark averages the copies.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, try_divide, xxhash64

from ledgerhound.llm import (
    arrays,
    blocks,
    descent,
    lexicon,
    texts,
    window_network,
    word_pieces,
)
from ledgerhound.llm.documents import restore_columns, stash_columns
from ledgerhound.llm.lexicon import Lexicon
from ledgerhound.llm.window_network import (
    BOUNDARY_ID,
    EMBEDDING,
    FIRST_PIECE_ID,
    MAX_OUTPUT_WEIGHT,
    CONTEXT_RADIUS,
    LAYER_SHAPES,
    NUM_TOKENS,
)
from ledgerhound.sources.scratch import workspace

# Boundaries of each epoch's slices, over 16 hash buckets. The small initial slices are a warm-up that
# aligns the tasks; without it, their updates would cancel out when averaged.
SLICE_EDGES = (0, 1, 4, 16)
# Interpolation weight of the piece network against the lexicon, once it has been trained on any pieces.
PIECE_SHARE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Masked language model. Token ids below `texts.NUM_SHAPES` are word shapes; the rest map to `words`.

    `priors` and `weights` each have one entry for the word network and one for the piece network.
    The lexicon is a table in scratch space, so the model is only valid within the current Spark application.
    """

    words: pa.Array
    pieces: pa.Array
    priors: tuple[np.ndarray, np.ndarray]
    lexicon: Lexicon
    weights: np.ndarray
    piece_share: float = 0

    def with_counts(self, listed: pa.Table | None) -> "LanguageModel":
        """Return a picklable copy of the model with the lexicon table replaced by the `listed` rows."""
        return replace(self, lexicon=replace(self.lexicon, listed=listed))

    def tokens_of(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return np.where(
            indices < 0, texts.compute_word_shapes(words), texts.NUM_SHAPES + indices
        )

    def score_block(self, block: pa.Array) -> pa.StructArray:
        words = texts.split_words(block)
        token_ids = self.tokens_of(words.distinct)
        is_rare = token_ids < texts.NUM_SHAPES
        lexicon_log_probs = np.zeros(len(token_ids))
        lexicon_log_probs[is_rare] = self.lexicon.log_probabilities(
            words.distinct.filter(is_rare), token_ids[is_rare]
        )
        windows, piece_to_word = _build_windows(words, token_ids, self.pieces)
        token_log_probs, piece_log_probs = (
            window_network.log_probabilities(
                descent.named_views(weights, LAYER_SHAPES),
                prior,
                *_flatten_windows(rows),
            )
            for weights, prior, rows in zip(self.weights, self.priors, windows)
        )
        scores = lexicon_log_probs[words.codes]
        rare_indices = np.flatnonzero(is_rare[words.codes])
        if share := self.piece_share:
            piece_scores = np.bincount(piece_to_word, piece_log_probs)[rare_indices]
            scores[rare_indices] = np.logaddexp(
                scores[rare_indices] + np.log1p(-share), piece_scores + np.log(share)
            )
        scores += token_log_probs
        return arrays.to_structs(
            count=np.diff(words.offsets),
            total=arrays.segment_sums(scores, words.offsets),
        )


def train(
    docs: DataFrame,
    epochs: int = 1,
    batch_words: int = 2048,
    rate: float = 0.005,
    seed: int = 0,
) -> LanguageModel:
    """Count word frequencies in `text`, then train on every word for `epochs` epochs.

    Null and empty texts are ignored, and duplicate rows each count. An empty corpus gives a uniform
    distribution over shapes and bytes. Training is deterministic for the same input and partitioning.
    """
    blocks.configure_arrow_batch_size(docs.sparkSession)
    model = _build_frequency_model(docs, seed)
    bucket = pmod(xxhash64(lit(seed), "text"), SLICE_EDGES[-1])
    update_shape = (model.weights.size // EMBEDDING + 1, EMBEDDING)
    for epoch in range(epochs):
        for start, end in pairwise(SLICE_EDGES):
            slice_docs = docs.select("text").filter(bucket.between(start, end - 1))
            train_partition = partial(
                _descend, model.with_counts(None), batch_words, rate, seed + epoch
            )
            updates = blocks.sum_partition_matrices(
                slice_docs, train_partition, update_shape
            )
            mean_update = updates[1:].reshape(model.weights.shape) / max(
                updates[0, 0], 1
            )
            model = replace(
                model, weights=model.weights + mean_update.astype(np.float32)
            )
            if updates[0, 1]:
                model = replace(model, piece_share=PIECE_SHARE)
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` and `loss_per_token` (the log pseudo-perplexity).

    Text that is null or has no words gets 0 tokens, a log-likelihood of 0 and a null loss. Scores depend
    only on `text`, so duplicate rows score the same. The new columns replace any of the same name.
    """
    # Rename the other columns by position to avoid name collisions.
    renamed = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    score_block = partial(_score_block, model.with_counts(None))
    scored = lexicon.map_with_counts(
        renamed, model.lexicon.listed, score_block, "count long, total double"
    )
    return restore_columns(
        scored.toDF(*stash_columns(docs).columns, "scored"),
        n_tokens=col("scored.count"),
        pseudo_log_likelihood=col("scored.total"),
        loss_per_token=-try_divide("scored.total", "scored.count"),
    )


def _score_block(
    model: LanguageModel, block: pa.Array, listed: pa.Table
) -> pa.StructArray:
    return model.with_counts(listed).score_block(block)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_blocks(batches, "text", blocks.BATCH_BYTES):
        words = texts.split_words(block["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _build_frequency_model(docs: DataFrame, seed: int) -> LanguageModel:
    """Build the untrained model from exact counts of words, and of the shapes and pieces of rare words."""
    with workspace(docs.sparkSession) as store:
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        word_counts = store(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
        )
        # Score words that occur once by their spelling, so gibberish in the corpus can't inflate its own score.
        is_listed = col("count") > 1
        by_frequency = word_counts.rows.filter(is_listed).orderBy(desc("count"), "word")
        top_words = by_frequency.limit(NUM_TOKENS - texts.NUM_SHAPES).toArrow()
        words = top_words["word"].combine_chunks()
        rare_lexicon = lexicon.build_lexicon(word_counts.rows, is_listed, words)
        pieces, piece_counts = word_pieces.select_pieces(word_counts.rows, words)
    token_counts = np.concatenate(
        [rare_lexicon.shape_counts, top_words["count"].to_numpy()]
    )
    priors = window_network.compute_prior(
        np.pad(token_counts, (0, NUM_TOKENS - len(token_counts)))
    ), window_network.compute_prior(piece_counts)
    return LanguageModel(
        words,
        pieces,
        priors,
        rare_lexicon,
        np.stack([window_network.initial_weights(seed)] * len(priors)),
    )


def _build_windows(
    words: texts.Words, token_ids: np.ndarray, pieces: pa.Array
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the context windows for all words and all pieces, and the word index of each piece.

    Each window is a row holding the tokens before the masked token, the token itself, and the tokens after its word.
    """
    rare_indices = np.flatnonzero(token_ids < texts.NUM_SHAPES)
    piece_ids, piece_offsets = word_pieces.split(
        words.distinct.take(rare_indices), pieces
    )
    piece_counts = np.zeros(len(token_ids), np.int64)
    piece_counts[rare_indices] = np.diff(piece_offsets)
    lengths = piece_counts.take(words.codes)
    offsets = arrays.lengths_to_offsets(lengths)
    # Number of word and boundary tokens preceding each word's pieces.
    shifts = np.arange(1, len(offsets)) + CONTEXT_RADIUS * (
        arrays.parent_indices(words.offsets) + 1
    )
    piece_to_word = arrays.parent_indices(offsets)
    piece_indices = np.arange(offsets[-1])
    word_positions = offsets[:-1] + shifts - 1
    piece_positions = piece_indices + shifts.take(piece_to_word)
    ends = offsets[1:] + shifts
    source_shifts = (
        arrays.lengths_to_offsets(piece_counts).take(words.codes) - offsets[:-1]
    )

    tokens = np.full(
        len(lengths) + len(piece_to_word) + CONTEXT_RADIUS * len(words.offsets),
        BOUNDARY_ID,
        np.min_scalar_type(BOUNDARY_ID),
    )
    tokens[word_positions] = token_ids.astype(tokens.dtype).take(words.codes)
    tokens[piece_positions] = (
        (FIRST_PIECE_ID + piece_ids)
        .astype(tokens.dtype)
        .take(piece_indices + source_shifts.take(piece_to_word))
    )
    return [
        _extract_windows(tokens, word_positions, ends),
        _extract_windows(tokens, piece_positions, ends.take(piece_to_word)),
    ], piece_to_word


def _extract_windows(
    tokens: np.ndarray, positions: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts = positions - CONTEXT_RADIUS
    left_and_masked = [
        tokens[offset:].take(starts) for offset in range(CONTEXT_RADIUS + 1)
    ]
    return np.column_stack(
        [
            *left_and_masked,
            *(tokens[offset:].take(ends) for offset in range(CONTEXT_RADIUS)),
        ]
    )


def _flatten_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened windows and the positions of their masked tokens."""
    return windows.ravel(), np.arange(
        CONTEXT_RADIUS, windows.size, 2 * CONTEXT_RADIUS + 1
    )


def _descend(
    model: LanguageModel,
    batch_words: int,
    rate: float,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition. Return a row of word and piece counts, then the weight deltas scaled by word count."""
    weights = model.weights.copy()
    rng = np.random.default_rng(seed)
    counts = np.zeros(EMBEDDING)
    networks = [
        (descent.named_views(params, LAYER_SHAPES), descent.Adam(params, rate))
        for params in weights
    ]
    for block in blocks.iter_blocks(batches, "text"):
        words = texts.split_words(block["text"])
        windows, _ = _build_windows(
            words, model.tokens_of(words.distinct), model.pieces
        )
        for (layers, optimizer), prior, rows in zip(networks, model.priors, windows):
            num_steps = -(-len(rows) // batch_words)
            # Use strided batches so that each one mixes tokens from all documents in the block.
            for start in rng.permutation(num_steps):
                batch = rows.take(np.arange(start, len(rows), num_steps), axis=0)
                optimizer.step(
                    window_network.gradient(layers, prior, *_flatten_windows(batch))
                )
                layers.output.clip(
                    -MAX_OUTPUT_WEIGHT, MAX_OUTPUT_WEIGHT, out=layers.output
                )
        counts[: len(windows)] += [len(rows) for rows in windows]
    return np.vstack(
        [counts, counts[0] * (weights - model.weights).reshape(-1, EMBEDDING)]
    )
