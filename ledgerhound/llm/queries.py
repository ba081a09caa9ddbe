"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

`data_dir` is a directory containing the tables in `documents.SCHEMAS`. A `*_SQL` constant next to a
function is the equivalent query in plain DuckDB SQL, and the tests check that their results match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, coalesce, col, crc32, lit, sha2, size

from ledgerhound.llm import (
    chat_audit,
    chat_format,
    line_dedup,
    mixing,
    near_dedup,
    piece_encoding,
    pivot_search,
    pseudo_likelihood,
    quality_classifier,
    quality_rules,
    substring_dedup,
)
from ledgerhound.llm.documents import read_table

# Production data mixture: half web text, with books and encyclopedias oversampled.
RECIPE = mixing.MixtureConfig(
    domain_of_source={
        **dict.fromkeys(["src1", "src2", "src3", "src4", "src5"], "books"),
        **dict.fromkeys(["src6", "src7", "src8", "src9"], "encyclopedias"),
    },
    default_domain="web",
    domain_weights={"web": 5, "books": 3, "encyclopedias": 2},
    language_weights={"en": 3},
    source_weights={"src0": 2, "src1": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids whose labels are held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_and_classify(docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labels in `data_dir`, excluding the holdout set, and score the documents."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    return quality_classifier.classify(docs, quality_classifier.train(docs, labels))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, and whether it meets the 0.7 threshold."""
    scored_df = train_and_classify(read_table(spark, data_dir, "documents"), data_dir)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document's text."""
    deduped_df = line_dedup.delete_repeated_runs(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.select("doc_id", "n_lines", "n_deleted_lines", "text")


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantized inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize(col("embedding")).alias("vector")
    )
    return pivot_search.top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def summarize_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeated 200-byte substrings, with a hash of the remainder."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, identified by its smallest document id."""
    classes = near_dedup.near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return classes.select("doc_id", "class_id", "class_size")


def encode_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% merge dropout, and flag whether it round-trips."""
    encoded_df = piece_encoding.encode(
        read_table(spark, data_dir, "documents"), piece_encoding.load_vocabulary()
    )
    return encoded_df.select("doc_id", "n_tokens", "is_lossless", "token_ids")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality rules for its language and source."""
    evaluated_df = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    return evaluated_df.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def compute_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a network trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))
    return scored_df.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "loss_per_token"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations, parse them back, and return digests of their turns and training target text."""
    return chat_audit.compute_digests(
        chat_format.format_conversations(turns, chat_format.load_tokenizer())
    )


def build_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the production mixture, returning one row per document for each epoch in which it is read."""
    mixture_df = mixing.sample_mixture(read_table(spark, data_dir, "documents"), RECIPE)
    return mixture_df.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")
