"""Corpus table schemas, document keys and helpers for passing input columns through operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, struct, xxhash64

from ledgerhound.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
KEY_TYPE = "struct<id: long, digest: long>"
_PASSTHROUGH_PREFIX = "_given_"
_SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It must have the columns listed in `SCHEMAS`; extra columns are allowed."""
    return spark.read.parquet(input_path(data_dir, name))


def document_key() -> Column:
    """Return a non-null key that sorts by `doc_id` and distinguishes different texts with the same id."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("digest")
    )


def bounded_sample(
    rows: DataFrame, size: int, *hash_columns: Column | str
) -> DataFrame:
    """Sample up to `size` rows by a hash of `hash_columns`. Only about twice that many are gathered in one task."""
    sample_hash = pmod(xxhash64(*hash_columns), _SAMPLE_HASH_RANGE)
    fraction = (2 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE)
        .orderBy(sample_hash)
        .limit(size)
    )


def _column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def stash_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, and add `working_columns`."""
    passthrough_columns = [
        _column(name).alias(_PASSTHROUGH_PREFIX + name) for name in docs.columns
    ]
    return docs.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in working_columns.items()),
    )


def given(name: str) -> Column:
    """Return a stashed input column by its original name."""
    return _column(_PASSTHROUGH_PREFIX + name)


def restore_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Select the stashed columns under their original names, plus `results`, which replace columns of the same name."""
    names = [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in rows.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]
    columns = {
        name.lower() if name.lower() in results else name: given(name) for name in names
    } | results
    return rows.select(*(column.alias(name) for name, column in columns.items()))
