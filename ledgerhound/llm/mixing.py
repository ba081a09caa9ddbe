"""Sample a corpus to match target mixture weights, using only Spark built-in functions.

The corpus is a hierarchy of domain, language and source. The token budget is allocated top-down in
proportion to sibling weights. A node that cannot fill its share is capped at its capacity and the
shortfall is redistributed to its siblings; only what they cannot cover goes to the parent's siblings.
Each leaf then samples its documents in seeded random order, epoch by epoch, until it meets its budget.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from ledgerhound.llm.documents import document_key, restore_columns, stash_columns
from ledgerhound.operators.joins import size_aware_join
from ledgerhound.sources.scratch import Materialized, Store, materialize, workspace

LEVELS = ("domain", "lang", "source")
# Find each leaf's hash cutoff by its top 8 bits, then 24, then all 64, to avoid sorting the whole leaf.
HASH_PREFIX_SHIFTS = (56, 40, 0)


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture. Weights are relative among siblings and default to 1; a weight of 0 excludes the node.

    The budget is `total_tokens` if given, and otherwise `corpus_share` of all tokens. No document is
    used more than `max_epochs` times.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = [
            *self.domain_weights.values(),
            *self.language_weights.values(),
            *self.source_weights.values(),
        ]
        values = [*weights, self.total_tokens or 0, self.corpus_share]
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights and budgets must be finite and not negative, and max_epochs at least 1"
            )

    def weight(self, level: str) -> Column:
        weights = dict(
            zip(
                LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )[level]
        return _lookup_or_default(
            {name: float(weight) for name, weight in weights.items()}, col(level), 1.0
        )


def _lookup_or_default(mapping: Mapping, key: Column, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        create_map(*(lit(part) for item in mapping.items() for part in item))[key],
        lit(default),
    )


def word_count() -> Column:
    return regexp_count("text", lit(r"\S+"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch`, with `domain` and `n_tokens` added.

    `tokens` is the per-document token count and defaults to the word count of `text`. A document is
    sampled if it starts within its leaf's budget, so a leaf overshoots by less than one document.
    Increasing the budget only adds rows, and the result is independent of partitioning.

    Documents without tokens, such as null and empty texts, are never sampled. A null language or
    source is treated as an empty string, and ids may be null. Rows with the same id and text share a
    sampling hash and are sampled together. The new columns replace any of the same name.
    """
    counted_docs = _with_token_counts(docs, config, tokens)
    with workspace(docs.sparkSession) as store:
        sizes = store(
            counted_docs.select(*LEVELS, "identity", "n_tokens"), "sizes"
        ).rows.filter("n_tokens > 0")
        leaves = _compute_budgets(sizes, config, store)
        epochs = leaves.select(
            *LEVELS,
            expr("budget div tokens AS full_epochs"),
            expr("budget % tokens AS rest")
        )
        cutoffs = _find_hash_cutoffs(
            sizes, store(epochs.filter("rest > 0"), "open_epochs"), config, store
        )
        plan = materialize(
            epochs.drop("rest").join(cutoffs, list(LEVELS), "left"), "mixture"
        )

    joined = size_aware_join(counted_docs, plan, LEVELS, spread_by=["identity"])
    in_last_epoch = coalesce(_lot(config) <= col("last_lot"), lit(False))
    num_epochs = when(
        col("n_tokens") > 0, col("full_epochs") + in_last_epoch.cast("int")
    ).cast("int")
    sampled = joined.withColumn(
        "epoch", explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    )
    return restore_columns(
        sampled, domain=col("domain"), epoch=col("epoch"), n_tokens=col("n_tokens")
    )


def budgets(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return the available `tokens` and the `budget` that `sample_mixture` targets per domain, language and source."""
    return _compute_budgets(
        _with_token_counts(docs, config, tokens).filter("n_tokens > 0"),
        config,
        materialize,
    )


def _with_token_counts(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    lang, source = (coalesce(name, lit("")) for name in ("lang", "source"))
    return stash_columns(
        docs,
        domain=_lookup_or_default(
            config.domain_of_source, source, config.default_domain
        ),
        lang=lang,
        source=source,
        identity=xxhash64(document_key()),
        n_tokens=(word_count() if tokens is None else tokens).cast("long"),
    )


def _compute_budgets(
    sizes: DataFrame, config: MixtureConfig, store: Store
) -> DataFrame:
    leaves = store(
        sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")),
        "leaves",
        tokens=F.sum("tokens"),
    )
    total = config.total_tokens
    if total is None:
        total = round(config.corpus_share * (leaves.figures["tokens"] or 0))
    included = leaves.rows.filter(least(*map(config.weight, LEVELS)) > 0)
    nodes = included.groupBy("domain").agg(
        F.sum("tokens").alias("tokens"), lit(total).cast("long").alias("offered")
    )
    allocated = _allocate_sibling_budgets(nodes, LEVELS[:1], config)
    for path in (LEVELS[:2], LEVELS):
        parents = allocated.select(*path[:-1], col("budget").alias("offered"))
        nodes = (
            included.groupBy(*path)
            .agg(F.sum("tokens").alias("tokens"))
            .join(parents, list(path[:-1]))
        )
        allocated = _allocate_sibling_budgets(nodes, path, config)
    return store(allocated, "budgets").rows


def _allocate_sibling_budgets(
    nodes: DataFrame, path: tuple[str, ...], config: MixtureConfig
) -> DataFrame:
    """Allocate each parent's `offered` budget to its children by water-filling.

    Each child gets `min(capacity, level * weight)`. Children are sorted in saturation order, and each
    yields a candidate level by assuming that all earlier children are at capacity and the others split
    the remainder by weight. The true level is the maximum of these candidates.
    """
    *parent_keys, child_key = path
    nodes = nodes.withColumns(
        {
            "weight": config.weight(child_key),
            "capacity": col("tokens") * config.max_epochs,
        }
    )
    weight = col("weight")
    capacity = col("capacity")
    siblings = Window.partitionBy(*parent_keys)
    asc_window = siblings.orderBy(capacity / weight, child_key)
    desc_window = siblings.orderBy(desc(capacity / weight), desc(child_key))
    candidate = (col("offered") - F.sum(capacity).over(asc_window) + capacity) / F.sum(
        weight
    ).over(desc_window)
    with_level = nodes.withColumn("level", candidate).withColumn(
        "level", F.max("level").over(siblings)
    )
    # Round the running total rather than each share, so the integer budgets sum to the correct total.
    cumsum = F.round(
        F.sum(least(capacity, col("level") * weight)).over(asc_window)
    ).cast("long")
    budget = col("reached") - lag("reached", 1, 0).over(asc_window)
    return with_level.withColumn("reached", cumsum).select(
        *path, "tokens", least(budget, capacity).alias("budget")
    )


def _lot(config: MixtureConfig) -> Column:
    """Return the seeded sampling hash that orders documents within a leaf's final, partial epoch."""
    return xxhash64(lit(config.seed), "full_epochs", "identity")


def _find_hash_cutoffs(
    sizes: DataFrame, search_state: Materialized, config: MixtureConfig, store: Store
) -> DataFrame:
    """Find the sampling hash at which each leaf's final epoch reaches `rest` tokens.

    Each pass sums tokens by a longer hash prefix, within the bucket selected by the previous pass.
    """
    in_bucket = isnotnull("rest")
    for shift in HASH_PREFIX_SHIFTS:
        candidates = size_aware_join(
            sizes, search_state, LEVELS, spread_by=["identity"]
        ).filter(in_bucket)
        prefix = shiftright(_lot(config), shift)
        by_bucket = candidates.groupBy(
            *LEVELS, "full_epochs", "rest", prefix.alias("cell")
        )
        buckets = by_bucket.agg(F.sum("n_tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy(*LEVELS).orderBy("cell")
        ) - col("tokens")
        cutoff_buckets = buckets.withColumn(
            "rest", col("rest") - preceding_tokens
        ).filter("rest BETWEEN 1 AND tokens")
        search_state = store(cutoff_buckets.drop("tokens"), "cells")
        in_bucket = prefix == col("cell")
    return search_state.rows.select(*LEVELS, col("cell").alias("last_lot"))
