"""Tests for stored tables and scratch storage."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from ledgerhound.schemas import INT, TEXT, schema
from ledgerhound.session import temporary_settings
from ledgerhound.sources import catalog, files
from ledgerhound.sources.literals import create_literal_df
from ledgerhound.sources.scratch import new_scratch_path, workspace
from ledgerhound.sources.table import StoredTable
from tests.comparing import assert_same_rows

NOTES_SCHEMA = schema(day=INT, note=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA, partition_by="day")


def notes(spark, *rows):
    return create_literal_df(spark, NOTES_SCHEMA, rows)


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [("day", "int"), ("note", "string")]
    assert table.read().isEmpty()


def test_replacing_table_from_itself_preserves_earlier_snapshot(spark, table):
    table.replace(notes(spark, (1, "a"), (-2, "b")))
    snapshot_df = table.read()
    assert (
        table.replace(snapshot_df.withColumn("note", upper("note"))).rows_written == 2
    )
    assert_same_rows(table.read(), [(1, "A"), (-2, "B")])
    assert_same_rows(snapshot_df, [(1, "a"), (-2, "b")])


def test_failed_write_leaves_table_unchanged(spark, table):
    initial_version = table.replace(notes(spark, (1, "a")), {"source": "first"})
    with pytest.raises(PySparkException):
        table.replace(
            notes(spark, (2, "b")).withColumn(
                "note", raise_error(lit("stopped")).cast("string")
            )
        )
    assert table.version() == initial_version
    assert_same_rows(table.read(), [(1, "a")])


def test_upsert_deletes_only_existing_rows_without_rewriting_files(spark, table):
    table.replace(notes(spark, (1, "a"), (2, "b"), (12, "c")))
    table.append(notes(spark, (2, "d"), (3, "e")))
    original_files = set(table.read().inputFiles())
    assert (
        table.upsert(
            notes(spark, (2, "f"), (1, "g")), notes(spark, (2, ""), (3, ""))
        ).rows_written
        == 2
    )
    table.append(notes(spark, (3, "h")))
    expected = [(1, "a"), (1, "g"), (2, "f"), (3, "h"), (12, "c")]
    assert original_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        spark.sql(catalog.build_select_statement(table, NOTES_SCHEMA)), expected
    )
    assert table.fold_in_upserts().retired == []
    assert_same_rows(table.read(), expected)


def test_compaction_does_not_restore_deleted_rows_in_large_folders(spark, table):
    table.replace(spark.range(5000).selectExpr("1 AS day", "md5(string(id)) AS note"))
    table.upsert(notes(spark, (1, "new")), notes(spark, (1, "")))
    table.compact(smaller_than=10_000)
    assert_same_rows(table.read(), [(1, "new")])


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, table):
    table.upsert(notes(spark, (1, "a")), notes(spark, (1, "")))
    table.replace(notes(spark, (1, "b"), (2, "c")))
    table.upsert(notes(spark, (2, "d")), notes(spark, (2, "")))
    unused_files = {
        path
        for folder in table.unused_folders()
        for path in Path(folder).rglob("*.parquet")
    }
    active_files = {
        Path(path.removeprefix("file://")) for path in table.read().inputFiles()
    }
    assert unused_files == set(Path(table.path).rglob("*.parquet")) - active_files
    assert len(unused_files) == 2


def test_commit_metadata_survives_append_and_compaction_but_not_replace(spark, table):
    table.replace(notes(spark, (1, "a")), {"source": "first"})
    table.append(notes(spark, (1, "b")), {"batch": 4})
    assert table.compact().marks == {"source": "first", "batch": 4}
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])
    assert table.replace(notes(spark)).marks == {}


def test_compaction_skips_large_folders(spark, table):
    initial_version = table.replace(
        spark.range(5000).selectExpr("1 AS day", "md5(string(id)) AS note")
    )
    for version_number in range(2, 7):
        assert (
            table.append(notes(spark, (1, "small"))).number
            == table.version().number
            == version_number
        )
    compacted_version = table.compact(smaller_than=10_000)
    assert (compacted_version.folders[:-1], compacted_version.rows_written) == (
        initial_version.folders,
        5,
    )
    assert table.read().count() == 5005


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "00000001.json")
    files.create_text(spark, path, "één")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "twee")
    assert files.read_text(spark, path) == "één"


def test_workspace_is_removed_on_context_exit(spark):
    with workspace(spark) as materialize:
        materialized = materialize(spark.range(3), "numbers")
        assert materialized.count == materialized.rows.count() == 3
    assert not files.exists(spark, materialized.path)


def test_setting_is_restored_after_last_overlapping_context_exits(spark):
    config_key = "spark.ledgerhound.made.up"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(temporary_settings(spark, {config_key: "1"}))
        second.enter_context(temporary_settings(spark, {config_key: "2"}))
        first.close()
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_is_under_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(
        files, "make_temporary_folder", lambda spark, parent, label: f"{parent}/{label}"
    )
    assert new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared"), "edges"
    ).startswith("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", None), "edges")
