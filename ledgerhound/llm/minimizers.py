"""Split byte strings into segments whose suffixes belong in the same bucket, using minimizers.

A suffix's anchor (minimizer) is the substring with the smallest hash among the first `choices`
substrings within its first `length` bytes (Roberts et al., "Reducing Storage Requirements for Biological
Sequence Comparison", 2004). Suffixes with a common prefix of `length` bytes have the same anchor, as do
most adjacent suffixes, so a whole segment can be shuffled with a single copy of its bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerhound.llm import arrays, texts

SUFFIXES_AT_ONCE = 1 << 15
# The anchor never changes in periodic text, so start a new segment after about this many suffixes.
SEGMENT_SUFFIXES = 256


class Segments(NamedTuple):
    """Each segment covers `suffixes` consecutive suffixes from `start` in string `owner`; its `anchor` occurs `hits` times."""

    owner: np.ndarray
    start: np.ndarray
    suffixes: np.ndarray
    anchor: np.ndarray
    hits: np.ndarray


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a window aggregate from `width` to `target_width`, at most doubling it each step."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _substring_hashes(content: np.ndarray, size: int) -> np.ndarray:
    width = min(size, 8)
    hashes = texts.uint64_windows(content)[: len(content) - width + 1] << np.uint64(
        64 - 8 * width
    )
    hashes ^= hashes >> np.uint64(29)
    hashes *= arrays.GOLDEN_GAMMA
    for step in _doubling_steps(width, size):
        hashes = (
            hashes[:-step] * (arrays.GOLDEN_GAMMA + np.uint64(2 * step)) + hashes[step:]
        )
    return hashes


def _find_anchor_positions(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of each window's leftmost minimum. Positions are packed into the low 32 bits of the hash."""
    position_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, choices):
        minima = np.minimum(minima[:-step], minima[step:])
    return (minima & position_mask).view(np.int64)


def cut(
    content: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> Iterator[Segments]:
    """Yield segments that cover each suffix of at least `length` bytes exactly once."""
    string_bounds = np.sort(np.concatenate([offsets[:-1], offsets[1:] - length + 1]))
    batch_start, end = 0, len(content) - length + 1
    while batch_start < end:
        hashes = _substring_hashes(
            content[batch_start : batch_start + SUFFIXES_AT_ONCE + length - 1],
            length - choices + 1,
        )
        anchor_positions = _find_anchor_positions(hashes, choices)
        local_bounds = (
            string_bounds[
                slice(
                    *np.searchsorted(
                        string_bounds,
                        [batch_start, batch_start + len(anchor_positions)],
                    )
                )
            ]
            - batch_start
        )
        splits = np.union1d(arrays.run_starts(anchor_positions), local_bounds)
        # The last run may continue past this batch, so the next iteration reprocesses it.
        if batch_start + len(anchor_positions) == end or len(splits) == 1:
            splits = np.append(splits, len(anchor_positions))
        yield _build_segments(
            batch_start + splits[:-1],
            np.diff(splits),
            hashes[anchor_positions[splits[:-1]]].view(np.int64),
            offsets,
            length,
        )
        batch_start += splits[-1]


def _build_segments(
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    offsets: np.ndarray,
    length: int,
) -> Segments:
    """Drop runs that extend past the end of their string, and merge adjacent runs with the same anchor."""
    string_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[string_idx + 1]
    string_idx, starts, sizes, anchors = (
        string_idx[in_bounds],
        (starts - offsets[string_idx])[in_bounds],
        sizes[in_bounds],
        anchors[in_bounds],
    )
    group_starts = arrays.run_starts(string_idx, anchors)
    offset_in_group = starts - np.repeat(
        starts[group_starts], np.diff(group_starts, append=len(starts))
    )
    group_starts = arrays.run_starts(
        string_idx, anchors, offset_in_group // SEGMENT_SUFFIXES
    )
    bounds = np.append(group_starts, len(starts))
    return Segments(
        string_idx[group_starts],
        starts[group_starts],
        arrays.segment_sums(sizes, bounds),
        anchors[group_starts],
        np.diff(bounds),
    )
