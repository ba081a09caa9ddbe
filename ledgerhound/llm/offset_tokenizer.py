"""Byte-level BPE tokenizer that returns character offsets for each token."""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from ledgerhound.llm import arrays

# Standard byte-level BPE pre-tokenization. Whitespace is matched 1,000 characters at a time, which gives the same
# splits as `\s+(?!\S)` without overflowing the regex engine's stack on a run of a million characters.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,1000}(?!\S))+|\s+"


@dataclass(frozen=True)
class OffsetTokenizer:
    """BPE tokenizer with offset lookup tables indexed by token id.

    `characters` counts the characters that start in a token; `begins_inside` flags tokens that start mid-character.
    """

    encoding: tiktoken.Encoding
    characters: np.ndarray
    begins_inside: np.ndarray

    @classmethod
    def from_file(
        cls, path: str, special_tokens: Sequence[str], pattern: str = SPLIT_PATTERN
    ) -> "OffsetTokenizer":
        """Load a file with one Base64 token and its rank per line. Special tokens get the ids after the last rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special = {
            token: token_id
            for token_id, token in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        encoding = tiktoken.Encoding(
            Path(path).stem,
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes |= {token_id: token.encode() for token, token_id in special.items()}
        token_bytes, offsets = arrays.from_binary(
            pa.array(map(id_to_bytes.get, range(encoding.n_vocab)), pa.binary())
        )
        is_continuation = token_bytes & 0xC0 == 0x80
        starts_mid_char = is_continuation.take(offsets[:-1], mode="clip")
        return cls(
            encoding,
            arrays.segment_sums(~is_continuation, offsets, np.int32),
            starts_mid_char,
        )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids with start and end offsets in code points, widening spans to whole characters."""
        ids = self.encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        char_counts = self.characters[ids]
        ends = np.cumsum(char_counts, dtype=np.int32)
        return ids, ends - char_counts - self.begins_inside[ids], ends
