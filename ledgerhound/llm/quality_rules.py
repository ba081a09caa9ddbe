"""Quality rules with adaptive thresholds per language and source.

Distributions differ between groups: German words are long, and source code is full of symbols.
Each rule therefore uses per-group interquartile range (IQR) bounds, estimated from quantile sketches.
Unlike a percentile cutoff, IQR bounds remove nothing from a group that has no outliers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerhound.llm import arrays, blocks, quantile_sketch, texts
from ledgerhound.llm.documents import given, restore_columns, stash_columns
from ledgerhound.operators.joins import size_aware_join
from ledgerhound.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Base checks for all groups: minimum word count and maximum percentage of repeated words.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


class Rule(NamedTuple):
    """A threshold rule on the ratio of two counts. `min_spread` is a floor on the interquartile range."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    has_lower_limit: bool = False

    def ratio(self) -> Column:
        return try_divide(
            col("counts")[self.numerator], col("counts")[self.denominator]
        )


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Evaluate each document's full `text` against the thresholds for its `lang` and `source`.

    Adds the counts from `count_block`, `base_failed` (under 50 words, or over half of them repeated),
    `failed_rules` and `kept`. A rule fails if its ratio is more than `iqr_factor` IQRs outside the
    quartiles of the documents that passed the base checks; a ratio equal to the threshold passes. A
    source with fewer than `min_group_size` such documents falls back to its language's merged sketch.

    A null text has no words, so it fails the base checks. A null language or source forms its own
    group. Duplicate rows are all counted and get the same result. The new columns overwrite any of
    the same name, and `text` is dropped; use `filter_by_rules` to retain it.
    """
    metrics_df = materialize(
        _compute_text_metrics(docs).drop(given("text")), "counts"
    ).rows
    evaluated_df = _apply_thresholds(
        metrics_df,
        compute_thresholds(
            sketch_ratios(metrics_df, rules), rules, iqr_factor, min_group_size
        ),
        rules,
    )
    result_cols = {name: col(name) for name in ("base_failed", "kept", "failed_rules")}
    return restore_columns(
        evaluated_df,
        **{name: col("counts")[name] for name in COUNT_COLUMNS},
        **result_cols,
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
) -> DataFrame:
    """Return the rows that pass `apply_rules`, unchanged. Computing metrics twice is cheaper than moving the texts."""
    metrics_df = _compute_text_metrics(docs)
    sketches = materialize(sketch_ratios(metrics_df, rules), "sketches").rows
    return restore_columns(
        _apply_thresholds(
            metrics_df,
            compute_thresholds(sketches, rules, iqr_factor, min_group_size),
            rules,
        ).filter("kept")
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    counts_udf = blocks.block_udf(
        count_block, ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines"))
    )
    return stash_columns(
        docs,
        group=struct("lang", "source"),
        lot=xxhash64("doc_id"),
        counts=counts_udf("text"),
    )


def _fails_base_checks() -> Column:
    word_count = col("counts.n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("counts.n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )


def sketch_ratios(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build a quantile sketch per `group` and `rule` from the documents that pass the base checks."""
    ratios = array(
        *(
            struct(lit(rule.name).alias("rule"), rule.ratio().alias("ratio"))
            for rule in rules
        )
    )
    ratios_df = metrics_df.filter(~_fails_base_checks()).select("group", inline(ratios))
    return quantile_sketch.build_sketches(ratios_df, ["group", "rule"], "ratio")


def compute_thresholds(
    sketches: DataFrame, rules: Sequence[Rule], iqr_factor: float, min_group_size: int
) -> DataFrame:
    """Compute `limits` for each `group`: a map from rule name to its `lower` and `upper` thresholds."""
    quartiles = {"first": 0.25, "third": 0.75}
    language = struct("group.lang")
    group_quartiles = quantile_sketch.estimate_quantiles(
        sketches, ["group", "rule"], quartiles
    ).withColumn("language", language)
    lang_sketches = quantile_sketch.merge(
        sketches.withColumn("language", language), ["language", "rule"]
    )
    lang_quartiles = quantile_sketch.estimate_quantiles(
        lang_sketches, ["language", "rule"], quartiles
    )
    lang_quartiles = materialize(
        lang_quartiles.select("language", "rule", struct(*quartiles).alias("wider")),
        "languages",
    )
    joined_df = size_aware_join(
        group_quartiles, lang_quartiles, ["language", "rule"], spread_by=["group"]
    )

    estimates = when(col("count") >= min_group_size, struct(*quartiles)).otherwise(
        col("wider")
    )
    min_spread = create_map(
        *(lit(item) for rule in rules for item in (rule.name, float(rule.min_spread)))
    )
    margin = iqr_factor * greatest(
        estimates["third"] - estimates["first"], min_spread[col("rule")]
    )
    bounds = struct(
        (estimates["first"] - margin).alias("lower"),
        (estimates["third"] + margin).alias("upper"),
    )
    return joined_df.groupBy("group").agg(
        map_from_entries(collect_list(struct("rule", bounds))).alias("limits")
    )


def _apply_thresholds(
    metrics_df: DataFrame, thresholds_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    def name_if_failed(rule: Rule) -> Column:
        bounds = col("limits")[rule.name]
        too_low = (rule.ratio() < bounds["lower"]) & lit(rule.has_lower_limit)
        return when(too_low | (rule.ratio() > bounds["upper"]), rule.name)

    joined_df = size_aware_join(
        metrics_df, materialize(thresholds_df, "limits"), ["group"], spread_by=["lot"]
    )
    failed_rules = array_compact(array(*map(name_if_failed, rules)))
    passes_all = ~_fails_base_checks() & (size(failed_rules) == 0)
    return joined_df.withColumns(
        {
            "base_failed": _fails_base_checks(),
            "kept": passes_all,
            "failed_rules": failed_rules,
        }
    )


def count_block(block: pa.Array) -> pa.StructArray:
    """Compute the quality counts for each text, splitting words on ASCII whitespace.

    Returns `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `SYMBOLS`),
    `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and
    `n_repeat_words` (words covered by a trigram that occurs more than once in the text).
    """
    words = texts.split_words(block)
    content, offsets = arrays.from_binary(words.distinct)
    symbol_counts = arrays.segment_sums(
        np.isin(content, list(SYMBOLS)), offsets, np.int64
    )
    n_lines, n_distinct_lines = _line_counts(block)
    return arrays.to_structs(
        n_words=np.diff(words.offsets),
        word_chars=arrays.segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes],
            words.offsets,
            np.int64,
        ),
        n_symbols=arrays.segment_sums(symbol_counts[words.codes], words.offsets),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=arrays.segment_sums(
            _in_repeated_trigram(words), words.offsets, np.int64
        ),
        n_lines=n_lines,
    )


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _line_counts(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(block, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_idx = arrays.parent_indices(arrays.list_offsets(line_lists))[has_word]
    distinct_keys = np.unique(
        _dictionary_encode(lines)[has_word] * len(block) + doc_idx
    )
    return np.bincount(doc_idx, minlength=len(block)), np.bincount(
        distinct_keys % len(block), minlength=len(block)
    )


def _in_repeated_trigram(words: texts.Words) -> np.ndarray:
    n_trigrams = np.maximum(np.diff(words.offsets) - 2, 0)
    starts = arrays.concat_ranges(words.offsets[:-1], n_trigrams)
    first, second, third = (words.codes[starts + offset] for offset in range(3))
    doc_idx = np.repeat(np.arange(len(n_trigrams)), n_trigrams)
    base = len(words.distinct)
    trigram_codes = _dictionary_encode(
        _dictionary_encode((doc_idx * base + first) * base + second) * base + third
    )
    repeated_starts = starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered
