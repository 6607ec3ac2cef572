"""Tests for raw folders, catalog tables, batch tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from roadgauge.sources import batch_table, extracts, scratch
from roadgauge.sources.batch_table import BatchTable
from roadgauge.sources.catalog import Database
from roadgauge.sources.tables import literal_table
from tests.builders import row_multiset, make_df, region_row

SCHEMA = "key INT, name STRING"


def failing_rows(spark):
    """Return a DataFrame that raises on one task's last row, causing a partial write."""
    name_expr = "if(id = 39, raise_error('made-up failure'), 'new') AS name"
    return spark.range(40, numPartitions=4).selectExpr("int(id) AS key", name_expr)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic names that CSV dialects tend to mangle.
    names = [" a ", '"', '""', "\\", '\\"', ",", "#", "a\nb", "a\r\nb", "\r", "\t"]
    names += ["null", "\0", None, "\ufeffa", "region_name", "x" * 50_000]
    areas = ["North", "", "01", "a/b=%[*]"]
    rows = [region_row(name, name, area) for name in names for area in areas]
    rows.append(region_row("region_ons_code", "region_name"))
    raw = extracts.RawFolder(spark, str(tmp_path), multiline=True)
    source_df = make_df(spark, "area_regions", rows)
    raw.write(extracts.REGIONS, source_df)
    assert row_multiset(raw.read(extracts.REGIONS)) == row_multiset(source_df)


def test_extract_files_are_aligned_by_column_name(spark, tmp_path):
    (tmp_path / "regionsNorth.csv").write_text(
        "region_ons_code,region_name\r\nN1,Moor\r\n"
    )
    (tmp_path / "regionsSouth.csv").write_text(
        "\ufeffregion_name,id,region_ons_code\nFen,7,S1\n"
    )
    regions_df = extracts.RawFolder(spark, str(tmp_path)).read(extracts.REGIONS)
    assert row_multiset(regions_df) == {
        ("N1", "Moor", "North"): 1,
        ("S1", "Fen", "South"): 1,
    }


def test_read_raises_on_missing_extract_or_column(spark, tmp_path):
    (tmp_path / "regionsNorth.csv").write_text("region_ons_code\nN1\n")
    raw = extracts.RawFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns region_name"):
        raw.read(extracts.REGIONS)
    with pytest.raises(FileNotFoundError):
        raw.read(extracts.COUNTS)


def test_log_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 50 else "" for number in range(400)]
    raw = extracts.RawFolder(spark, str(tmp_path))
    (tmp_path / extracts.WEATHER_LOG).mkdir()
    for file_name, file_lines in [("b", lines[150:]), ("a", lines[:150])]:
        (tmp_path / extracts.WEATHER_LOG / file_name).write_text("\n".join(file_lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert sorted(raw.read_log(numbered=True).collect()) == list(
            enumerate(lines, start=1)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("file_format", ["orc", "parquet"])
def test_writes_use_declared_format_and_align_columns_by_name(
    spark, database, file_format
):
    database.create("t", SCHEMA, file_format)
    database.overwrite("t", literal_table(spark, [(0, "gone")], SCHEMA))
    database.overwrite("t", literal_table(spark, [("a", 1)], "name STRING, key INT"))
    stored_df = database.append(
        "t", literal_table(spark, [("b", 2)], "name STRING, key INT")
    )
    assert sorted(spark.sql(f"SELECT * FROM {database.name}.t").collect()) == [
        (1, "a"),
        (2, "b"),
    ]
    assert all(file.endswith(file_format) for file in stored_df.inputFiles())


def test_failed_overwrite_preserves_existing_rows(spark, database):
    database.store("t", literal_table(spark, [(1, "old")], SCHEMA))
    with pytest.raises(PySparkException, match="made-up failure"):
        database.overwrite("t", failing_rows(spark))
    assert database.read("t").collect() == [(1, "old")]
    assert Database(spark, database.folder).read("t").collect() == [(1, "old")]


def test_append_rejects_missing_column(spark, database):
    database.create("t", SCHEMA, "orc")
    with pytest.raises(PySparkException, match="`name` cannot be resolved"):
        database.append("t", literal_table(spark, [(1,)], "key INT"))


def test_reopening_database_at_another_location_switches_tables(
    spark, database, tmp_path
):
    database.create("t", "id BIGINT", "orc")
    database.overwrite("t", spark.range(2))
    other_database = Database(spark, str(tmp_path / "other"), database.name)
    assert other_database.store("t", spark.range(3)).count() == 3
    assert Database(spark, database.folder, database.name).read("t").count() == 2


def test_store_allows_schema_change(spark, database):
    database.store("t", literal_table(spark, [(1, "a")], SCHEMA))
    assert database.store("t", spark.range(1)).columns == ["id"]


def test_store_overwrites_all_partitions(spark, database):
    database.store("t", literal_table(spark, [(1, "a"), (2, "b")], SCHEMA), "key")
    stored_df = database.store("t", literal_table(spark, [(2, "c")], SCHEMA), "key")
    assert stored_df.collect() == [(2, "c")]
    assert all("/key=2/" in file for file in stored_df.inputFiles())
    assert Database(spark, database.folder).read("t").count() == 1


def test_split_returns_both_tables_when_one_is_empty(spark, database):
    df = literal_table(spark, [(None, "a")], SCHEMA)
    valid_df, rejected_df = database.split(
        df, "key > 0", ("good", ["key"]), ("bad", ["name"])
    )
    assert (valid_df.collect(), rejected_df.collect()) == ([], [("a",)])


def test_reset_drops_tables_without_deleting_files(spark, database):
    files = database.store("t", spark.range(1)).inputFiles()
    database.reset()
    assert not database.exists("t")
    assert not Database(spark, database.folder).exists("t")
    assert all(local_path(file).exists() for file in files)


def test_reset_refuses_to_drop_managed_table(spark, database):
    spark.range(1).write.saveAsTable(database.qualified("theirs"))
    with pytest.raises(ValueError, match="managed tables: theirs"):
        database.reset()
    assert database.read("theirs").count() == 1


def test_database_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a valid"):
        Database(spark, name="a; b")


def test_batch_writes_are_idempotent_and_modify_only_target_partitions(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), SCHEMA, "key div 10")

    initial_df = literal_table(
        spark, [(1, "a"), (2, "b"), (11, "c"), (21, "d")], SCHEMA
    )
    open_table().append(1, initial_df)
    open_table().append(1, initial_df)
    untouched_files = open_table().read([2]).inputFiles()
    open_table().upsert(
        2, literal_table(spark, [(2, "B"), (3, "C")], SCHEMA), ["key"], [0]
    )
    open_table().replace(3, literal_table(spark, [], SCHEMA), [1])
    with pytest.raises(PySparkException, match="made-up failure"):
        open_table().replace(4, failing_rows(spark), arranged=True)

    table = open_table()
    assert sorted(table.read().collect()) == [(1, "a"), (2, "B"), (3, "C"), (21, "d")]
    assert table.read([2]).inputFiles() == untouched_files
    assert table.next_batch() == 4
    with pytest.raises(ValueError, match="is partitioned by"):
        BatchTable(spark, str(tmp_path), SCHEMA).read()


def test_small_appends_are_compacted_without_losing_rows_or_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MAX_FOLDERS_PER_PARTITION", 3)
    writer, reader = (BatchTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for batch_id in (0, 1, 5, 2, 1):
        writer.append(batch_id, literal_table(spark, [(batch_id, "a")], SCHEMA))
        assert reader.has(batch_id)
    assert sorted(row.key for row in reader.read().collect()) == [0, 1, 2, 5]
    assert len(reader.read().inputFiles()) == 2
    assert reader.written_by(2).collect() == [(2, "a")]
    assert not reader.has(3)


def test_short_lived_steps_clean_up_only_their_own_folders(spark):
    persistent_path = local_path(scratch.materialize(spark.range(1)).inputFiles()[0])
    with scratch.short_lived_steps(spark):
        scoped_path = local_path(scratch.materialize(spark.range(1)).inputFiles()[0])
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert persistent_path.exists() and not scoped_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "step"
        )


def test_expire_deletes_only_old_versions_from_current_run(spark, tmp_path):
    def open_table():
        return BatchTable(spark, str(tmp_path), SCHEMA, "key")

    open_table().replace(0, literal_table(spark, [(0, "earlier run")], SCHEMA))
    (previous_run_dir,) = tmp_path.glob("version_*")
    (tmp_path / "notes.txt").write_text("someone else's")
    table = open_table()
    table.append(1, literal_table(spark, [(1, "untouched")], SCHEMA))
    for batch_id in range(2, 21):
        table.replace(batch_id, literal_table(spark, [(0, str(batch_id))], SCHEMA), [0])
    assert table.expire(keep=2) == [str(previous_run_dir)]
    assert len(list(tmp_path.glob("version_*"))) == 5
    assert previous_run_dir.exists() and (tmp_path / "notes.txt").exists()
    assert sorted(table.read().collect()) == [(0, "20"), (1, "untouched")]


def test_expire_retains_folders_referenced_by_any_table(spark, database):
    df = literal_table(spark, [(1, "a"), (0, "b")], SCHEMA)
    database.split(df, "key > 0", ("good", ["key"]), ("bad", ["name"]))
    for row_count in range(3):
        database.store("good", spark.range(row_count))
    assert database.expire(keep=0) == []
    assert len(list(local_path(database.folder).glob("good/version_*"))) == 2
    assert (database.read("good").count(), database.read("bad").collect()) == (
        2,
        [("b",)],
    )
