"""Group near-duplicate documents into classes using weighted MinHash.

Exact duplicates are removed first, and each distinct text gets a banded signature (see `weighted_minhash`).
Texts that match in a band share an LSH bucket and become candidates. Each candidate is verified against
its bucket's leader, which connects most of a group in linear time regardless of its size. Members
still outside the leader's component are then verified against the whole bucket, so no edge is
missed. The classes are the connected components of the verified edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    row_number,
    sha2,
    struct,
    substring,
    xxhash64,
)

from ledgerhound.llm import weighted_minhash
from ledgerhound.llm.documents import given, restore_columns, stash_columns
from ledgerhound.llm.verification import verify_candidates
from ledgerhound.llm.weighted_minhash import SimilarityConfig
from ledgerhound.operators.graph import connected_components
from ledgerhound.operators.joins import size_aware_join, skew_aware_join
from ledgerhound.sources.scratch import Materialized, materialize, workspace

# Size of a profile excluding its shingles. This bounds the number of short texts in a tile.
PROFILE_OVERHEAD_BYTES = 2048


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the smallest `doc_id` in the document's class) and `class_size` (the class's row count).

    Two texts match if they are identical or if the weighted Jaccard similarity of their shingles
    meets the threshold under either TF-IDF or raw count weights. Exact duplicates count once in the
    document frequencies, and count-based matches hold however many near duplicates are added.

    Null text is treated as empty, and texts without words match only their exact duplicates. Repeated
    rows count as exact duplicates. Null ids are ignored when choosing `class_id`, so it is null only if
    every id in the class is null. The new columns replace any of the same name.
    """
    keyed = stash_columns(
        docs, digest=_text_digest(), place=xxhash64("doc_id").cast("string")
    )
    classes = _compute_classes(docs, config).rows.select(
        "digest", "copies", "class_id", "class_size"
    )
    return restore_columns(
        skew_aware_join(keyed, classes, "digest", "copies", "place"),
        class_id=coalesce("class_id", given("doc_id")),
        class_size=coalesce("class_size", lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class of `near_duplicate_classes`, choosing the smallest id with nulls last."""
    duplicates = _compute_classes(docs, config).rows.filter(
        col("digest") != col("kept_digest")
    )
    # Spark also applies the row_number = 1 filter before the shuffle, so exact duplicates don't cause skew.
    window = Window.partitionBy("digest").orderBy(asc_nulls_last(given("doc_id")))
    deduped = (
        stash_columns(docs, digest=_text_digest())
        .withColumn("copy", row_number().over(window))
        .filter("copy = 1")
    )
    return restore_columns(
        deduped.join(
            duplicates.select("digest").hint("shuffle_hash"), "digest", "left_anti"
        )
    )


def _text() -> Column:
    return coalesce("text", lit(""))


def _text_digest() -> Column:
    return substring(sha2(_text(), 256), 1, 32)


def _compute_classes(docs: DataFrame, config: SimilarityConfig) -> Materialized:
    """Return the row count (`copies`), class and representative digest for each text in a multi-row class."""
    with workspace(docs.sparkSession) as store:
        distinct_texts = (
            docs.select(_text().alias("text"))
            .distinct()
            .withColumn("digest", _text_digest())
        )
        profiles = weighted_minhash.profiles(distinct_texts, config, store).rows
        followers = store(_get_bucket_followers(profiles), "followers").rows
        leader_edges = store(
            verify_candidates(_group_by_leader(followers), profiles, config),
            "first_links",
        ).rows
        components = store(connected_components(leader_edges), "components")
        unresolved = store(
            _get_unresolved_buckets(followers, components), "unsettled"
        ).rows
        extra_edges = store(
            verify_candidates(unresolved, profiles, config), "further_links"
        )
        if extra_edges.count:
            edges = extra_edges.rows.union(components.rows.select("node", "component"))
            components = store(connected_components(edges), "components")

        texts = docs.groupBy(_text_digest().alias("digest")).agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        )
        labelled = texts.join(
            components.rows.withColumnRenamed("node", "digest"), "digest", "left"
        )
        duplicates = labelled.filter("copies > 1 OR component IS NOT NULL")
        members = store(
            duplicates.withColumn("component", coalesce("component", "digest")),
            "members",
        ).rows
        classes = members.groupBy("component").agg(
            count("*").alias("count"),
            F.min("id").alias("class_id"),
            F.sum("copies").alias("class_size"),
            F.min(struct(isnull("id"), "id", "digest"))["digest"].alias("kept_digest"),
        )
        return materialize(
            skew_aware_join(members, classes, "component", "count", "digest"), "classes"
        )


def _get_bucket_followers(profiles: DataFrame) -> DataFrame:
    """Return the members of each `bucket` except its `leader`, the text with the highest shared weight fraction."""
    size = length("hashes") + length("weights") + PROFILE_OVERHEAD_BYTES
    text_info = struct(
        (col("shared")[0] / col("total")[0]).alias("typicality"),
        "digest",
        size.alias("bytes"),
    )
    members = profiles.select(
        text_info.alias("text"), posexplode("bands").alias("band", "bucket")
    )
    leaders = members.groupBy("bucket").agg(
        count("*").alias("count"), F.max("text").alias("leader")
    )
    salted = members.withColumn("place", xxhash64("text.digest", "band"))
    joined = skew_aware_join(
        salted, leaders.filter("count > 1"), "bucket", "count", "place"
    )
    return joined.filter("text.digest != leader.digest").select(
        "bucket", "band", "text.digest", "text.bytes", "leader"
    )


def _group_by_leader(followers: DataFrame) -> DataFrame:
    """Build one candidate group per leader from its followers in all bands, with the leader as the only probe."""
    group = xxhash64("leader.digest").alias("group")
    leaders = followers.select(
        group, "leader.digest", "leader.bytes", lit(True).alias("is_probe")
    )
    members = leaders.union(
        followers.select(group, "digest", "bytes", lit(False))
    ).distinct()
    return members.withColumns({"component": col("digest"), "band": lit(0)})


def _get_unresolved_buckets(
    followers: DataFrame, components: Materialized
) -> DataFrame:
    """Return the buckets with followers outside the leader's component, marking those followers as probes.

    Buckets with identical followers are deduplicated, keeping the one from the lowest band.
    """
    members = followers.select(
        col("bucket").alias("group"), "band", "digest", "bytes", "leader"
    )
    for digest_col, output_col in (
        ("leader.digest", "leading"),
        ("digest", "component"),
    ):
        joined = size_aware_join(
            members.withColumn("node", col(digest_col)),
            components,
            ["node"],
            ["digest", "band"],
        )
        members = joined.select(
            *members.columns, coalesce("component", "node").alias(output_col)
        )
    members = members.withColumn("is_probe", col("component") != col("leading")).drop(
        "leader", "leading"
    )
    buckets = members.groupBy("group", "band").agg(
        count("*").alias("count"),
        bit_xor(xxhash64("digest")).alias("roll"),
        F.max("is_probe").alias("is_open"),
    )
    deduped = (
        buckets.filter("is_open")
        .groupBy("roll", "count", "is_open")
        .agg(min_by("group", "band").alias("group"))
    )
    salted = members.withColumn("place", xxhash64("digest", "band"))
    flagged = skew_aware_join(salted, deduped.drop("roll"), "group", "count", "place")
    return flagged.filter("is_open").select(members.columns)
