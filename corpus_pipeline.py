"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables.
Its output is materialized as Parquet and read back as the next stage's `docs`, so losing an executor
recomputes at most part of one stage. All stages but the last return the columns of `documents`.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ledgerhound.llm import line_dedup, mixing, near_dedup, piece_encoding, queries
from ledgerhound.llm.documents import read_table
from ledgerhound.session import build_session
from ledgerhound.sources.scratch import Store, materialize, workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return (
        queries.train_and_classify(docs, sf_dir).filter("predicted = 1").select(COLUMNS)
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, recompute `n_chars`, and drop documents left blank as a result.

    Documents with no deleted lines are kept, including null, empty and duplicate ones.
    """
    deduped_df = line_dedup.delete_repeated_runs(docs)
    filtered_df = deduped_df.filter(
        (col("n_deleted_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return near_dedup.drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture, with one row per document per sampled epoch. Documents with no words are dropped."""
    return mixing.sample_mixture(docs, queries.RECIPE).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and check that it round-trips. Null and empty texts have no tokens."""
    encoded_df = piece_encoding.encode(docs, piece_encoding.load_vocabulary())
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "is_lossless", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def _build_final_stage(spark: SparkSession, sf_dir: str, store: Store) -> DataFrame:
    """Run and materialize the upstream stages, and return the final stage's DataFrame."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir), name).rows
    return final_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final stage's files are kept."""
    with workspace(spark) as store:
        return materialize(_build_final_stage(spark, sf_dir, store), "encoded").rows


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    spark = build_session()
    with workspace(spark) as store:
        _build_final_stage(spark, arguments.tables, store).write.parquet(
            arguments.output
        )


if __name__ == "__main__":
    main()
