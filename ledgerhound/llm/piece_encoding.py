"""SentencePiece encoding with seeded BPE dropout, and decoding. Neither requires a shuffle."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, xxhash64

from ledgerhound.llm import blocks, merge_dropout
from ledgerhound.llm.documents import restore_columns, stash_columns
from ledgerhound.llm.merge_dropout import Vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
# Repeated spaces, a ligature, a full-width letter and a rare symbol exercise normalisation and byte fallback.
PROBE_TEXT = "  Unbelievably  ﬁne Ａ segmentations\t\U0001d11e\n"


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a local model file, by default `$TOKENIZER_DIR/piece_bpe_32k.model`.

    It must be a BPE model with byte fallback and no normalisation, as only those decode
    losslessly. The lookup tables are serialised with the tasks, so executors don't need the file.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    vocabulary = Vocabulary.of(model)
    (probe_ids,) = merge_dropout.encode(
        vocabulary, pa.array([PROBE_TEXT]), np.zeros(1, np.int64), dropout=0
    ).to_pylist()
    if probe_ids != model.encode(PROBE_TEXT):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and no normalisation"
        )
    return vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize `text` without truncation, adding `token_ids`, `n_tokens` and `is_lossless`.

    Each candidate merge is skipped with probability `dropout`, based on a hash of `seed`, `doc_id` and the
    merge. Task retries are therefore deterministic, while a different seed or id changes the segmentation.
    A dropout of 0 matches SentencePiece exactly. `is_lossless` is true if the ids decode to the original text.

    Null and empty texts have no tokens. A null id is a valid hash key, and duplicate rows get identical
    token ids. A literal U+2581, which SentencePiece would turn into a space, is encoded as byte tokens.
    The new columns replace any of the same name.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode_block(block: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = merge_dropout.encode(vocabulary, block, keys.to_numpy(), dropout)
        is_lossless = pc.equal(
            merge_dropout.decode(vocabulary, ids), block.fill_null("")
        )
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "is_lossless"])

    encode_udf = blocks.block_udf(encode_block, "ids array<int>, is_lossless boolean")
    return restore_columns(
        stash_columns(docs, encoded=encode_udf("text", xxhash64(lit(seed), "doc_id"))),
        token_ids=col("encoded.ids"),
        n_tokens=size("encoded.ids"),
        is_lossless=col("encoded.is_lossless"),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into the `text` column.

    A null array decodes to null and an empty array to an empty string. Null, control and unknown pieces
    are skipped, invalid UTF-8 becomes U+FFFD, and an id outside the vocabulary raises an error.
    """
    decode_udf = blocks.block_udf(partial(merge_dropout.decode, vocabulary), "string")
    return encoded.withColumn("text", decode_udf("token_ids"))
