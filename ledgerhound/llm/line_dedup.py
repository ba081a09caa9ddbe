"""Deduplicate repeated runs of lines using winnowing.

A window slides over each document's line hashes, and its minimum hash is selected as a fingerprint
(Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). The window size
equals the minimum run length, so any two occurrences of a qualifying run are guaranteed to share a
fingerprint. Positions are joined on their fingerprint and then extended backwards and forwards.
Identical extensions are grouped rather than compared pairwise, so a line that appears in a third of
all documents costs no more per occurrence than any other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    get,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerhound.llm.documents import (
    document_key,
    given,
    restore_columns,
    stash_columns,
)
from ledgerhound.operators.joins import skew_aware_join
from ledgerhound.sources.scratch import materialize, workspace

PADDING = " \t\r\x0b\x0c"


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Delete from `text` each run of lines that also starts earlier in the corpus, ordered by `doc_id`.

    A run qualifies if it has at least `min_lines` lines or `min_bytes` bytes: one long paragraph is
    enough, one short heading is not. Duplicates within a document are also deleted, and the first
    occurrence is kept. Lines are split on line feeds, trimmed and compared by a 64-bit hash. Blank lines
    neither count towards nor interrupt a run; those between two lines are deleted with the preceding one.

    Returns every row with the updated `text`, the original line count `n_lines` and `n_deleted_lines`,
    replacing columns of the same name. Null and empty texts are unchanged and have zero lines. Null ids
    sort first, and ties on id are broken by text hash. Rows with the same id and text are treated as
    one document: they are not deduplicated against each other, and all get the same result.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be positive")
    with workspace(docs.sparkSession) as store:
        positions_df = store(
            fingerprints(docs, min_lines, min_bytes), "fingerprints"
        ).rows
        runs_df = store(
            _extend_matches(
                _filter_shared_fingerprints(positions_df), min_lines, min_bytes
            ),
            "runs",
        ).rows
        duplicate_lines_df = _get_duplicate_runs(runs_df).select(
            "key", explode(sequence("first_line", "last_line")).alias("line_no")
        )
        deletions = materialize(
            duplicate_lines_df.groupBy("key").agg(
                collect_set("line_no").alias("deleted")
            ),
            "deletions",
        )

    # Use a sort-merge join, never a broadcast: the deletions grow with the corpus and Parquet understates their size.
    joined_df = stash_columns(docs, key=document_key()).join(
        deletions.rows.hint("merge"), "key", "left"
    )
    text = given("text")
    deleted_lines = col("deleted")
    return restore_columns(
        joined_df,
        text=when(deleted_lines.isNull(), text).otherwise(
            _remove_lines(text, deleted_lines)
        ),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0),
        n_deleted_lines=coalesce(array_size(deleted_lines), lit(0)),
    )


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once per row even if `function` references it once per line."""
    return transform(array(value), function)[0]


def _remove_lines(text: Column, deleted_lines: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), deleted_lines)
        return transform(line_numbers, lambda line_no: lines[line_no])

    return array_join(_bind_once(split(text, "\n"), get_remaining_lines), "\n")


def fingerprints(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return each document's window minima, with the surrounding lines needed to extend each into a run.

    `context` has `2 * min_lines - 1` entries with the minimum in the middle, null-padded at document boundaries.
    """

    def build_line_struct(line: Column, line_no: Column) -> Column:
        return struct(
            xxhash64(line).alias("hash"),
            octet_length(line).alias("bytes"),
            line_no.alias("line_no"),
        )

    def attach_trailing_blanks(lines: Column) -> Column:
        def get_last_line_no(line: Column, idx: Column) -> Column:
            return coalesce(get(lines, idx + 1)["line_no"] - 1, line["line_no"])

        return transform(
            lines,
            lambda line, idx: line.withField("last_no", get_last_line_no(line, idx)),
        )

    def find_window_argmin(_: Column, start: Column) -> Column:
        candidates, bytes_before = [], lit(0)
        for offset in range(min_lines):
            line = get("lines", start + offset)
            candidates.append(
                when(
                    bytes_before < min_bytes,
                    struct(line["hash"], (start + offset).alias("at")),
                )
            )
            bytes_before += coalesce(line["bytes"], lit(0))
        is_complete = (start + min_lines <= size("lines")) | (bytes_before >= min_bytes)
        return when(is_complete, array_min(array(*candidates))["at"])

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(PADDING)))
    lines = F.filter(
        transform(trimmed, build_line_struct), lambda line: line["bytes"] > 0
    )
    minima_idx = array_distinct(array_compact(transform("lines", find_window_argmin)))
    context_offsets = range(1 - min_lines, min_lines)
    contexts = transform(
        minima_idx,
        lambda idx: array(*(get("lines", idx + offset) for offset in context_offsets)),
    )
    hashed_df = docs.select(
        document_key().alias("key"),
        _bind_once(lines, attach_trailing_blanks).alias("lines"),
    )
    contexts_df = hashed_df.select("key", explode(contexts).alias("context"))
    return contexts_df.withColumn("fingerprint", col("context")[min_lines - 1]["hash"])


def _filter_shared_fingerprints(positions_df: DataFrame) -> DataFrame:
    """Keep the positions whose fingerprint was selected more than once."""
    counts_df = (
        positions_df.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .withColumn("is_shared", lit(True))
    )
    salted_df = positions_df.withColumn("place", xxhash64("key", "context.line_no"))
    return (
        skew_aware_join(salted_df, counts_df, "fingerprint", "count", "place")
        .filter("is_shared")
        .select("key", "context")
    )


def _extend_matches(
    positions_df: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Extend each position in both directions into qualifying runs. Longer matches are chains of these runs."""
    extensions = [
        F.slice("context", min_lines - lines_before, lines_before + 1 + lines_after)
        for lines_before in range(min_lines)
        for lines_after in range(min_lines - lines_before)
    ]
    extended_df = positions_df.select("key", explode(array(*extensions)).alias("lines"))
    run_bytes = aggregate("lines.bytes", lit(0), lambda acc, x: acc + x)
    runs_df = extended_df.filter(
        (size("lines") == min_lines) | (run_bytes >= min_bytes)
    ).select(
        "key",
        xxhash64("lines.hash").alias("run"),
        element_at("lines", 1)["line_no"].alias("first_line"),
        element_at("lines", -1)["last_no"].alias("last_line"),
    )
    return runs_df.dropna(subset=["first_line", "last_line"])


def _get_duplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Return every occurrence of each run except the first."""
    start = struct("key", "first_line")
    earliest_df = (
        runs_df.groupBy("run")
        .agg(count("*").alias("count"), F.min(start).alias("earliest"))
        .filter("count > 1")
    )
    salted_df = runs_df.withColumn("place", xxhash64(start))
    return skew_aware_join(salted_df, earliest_df, "run", "count", "place").filter(
        start != col("earliest")
    )
