from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meteolake.schemas import BIGINT, TIME, schema_of
from meteolake.sources import files, tables
from meteolake.sources.envelope_files import read_envelope_files, write_envelope_files
from meteolake.sources.scratch import materialise, materialise_all, scratch_folder, tidy
from meteolake.sources.tables import (
    DatePartitioning,
    MergeOnReadTable,
    AtomicTableSet,
    Table,
)
from tests.comparing import rows
from tests.samples import at, envelope, make_dataframe

SCHEMA = schema_of(id=BIGINT, time=TIME)


@pytest.fixture
def table(spark, root) -> Table:
    return Table(spark, root, SCHEMA, DatePartitioning("day", "time"))


def create_hourly_df(spark, *hours: int):
    return spark.createDataFrame([(hour, at(hour)) for hour in hours], SCHEMA)


def ids(df) -> list[int]:
    return [row_id for (row_id,) in rows(df, "id")]


def test_table_reads_as_empty_until_created_by_first_write(spark, table):
    assert table.find() is None
    assert (table.read().schema, ids(table.read())) == (SCHEMA, [])
    table.append(create_hourly_df(spark))
    assert table.exists()


def test_reads_have_snapshot_isolation(spark, table):
    table.append(create_hourly_df(spark, 1, 2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert (ids(snapshot_df), ids(table.read())) == ([1, 2], [2])


def test_failed_write_preserves_existing_rows(spark, table):
    table.append(create_hourly_df(spark, 1))
    with pytest.raises(PySparkException):
        table.replace(
            create_hourly_df(spark, 2, 3).filter(
                F.assert_true(F.col("id") == 2).isNull()
            )
        )
    assert ids(table.read()) == [1]


def test_append_rejects_mismatched_column_types(spark, table):
    with pytest.raises(TypeError):
        table.append(create_hourly_df(spark, 1).withColumn("id", F.lit("one")))


def test_date_partitions_are_read_and_replaced_independently(spark, table):
    table.append(create_hourly_df(spark, 1, 25, 49))
    first_day_files = table.read_days([at(0).date()]).inputFiles()
    table.replace_days(create_hourly_df(spark, 26), [at(24).date(), at(48).date()])
    assert (ids(table.read()), ids(table.read_from(at(24).date()))) == ([1, 26], [26])
    assert len(first_day_files) == 1
    assert set(first_day_files) < set(table.read().inputFiles())


def test_appended_rows_can_be_read_incrementally_until_overwrite(spark, table):
    table.append(create_hourly_df(spark, 1))
    start_commit = table.head()
    table.append_unseen(create_hourly_df(spark, 1, 2), "id")
    assert ids(table.read_appended(start_commit, table.head())) == [2]
    table.replace(table.read())
    assert table.read_appended(start_commit, table.head()) is None


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_incremental_reads(
    spark, table
):
    table.append(create_hourly_df(spark, 1, 25))
    start_commit = table.head()
    second_day_files = table.read_days([at(25).date()]).inputFiles()
    table.append(create_hourly_df(spark, 2))
    table.merge_folders()
    assert (len(table.head().paths), ids(table.read())) == (2, [1, 2, 25])
    assert table.read_days([at(25).date()]).inputFiles() == second_day_files
    assert ids(table.read_appended(start_commit, table.head())) == [2]


def test_merge_on_read_table_is_consistent_across_compaction(spark, root, monkeypatch):
    monkeypatch.setattr(tables, "PARTS_BEFORE_MERGE", 2)
    table = MergeOnReadTable(spark, root, SCHEMA, lambda df: df.distinct())
    states = []
    for hour in (2, 3, 4):
        table.add(create_hourly_df(spark, 1, hour))
        states.append((len(table.head().paths), ids(table.read())))
    assert states == [(1, [1, 2]), (2, [1, 2, 3]), (1, [1, 2, 3, 4])]


def test_writes_to_cloned_table_do_not_modify_source(spark, table, tmp_path):
    source = tmp_path / "source"
    create_hourly_df(spark, 1, 25).write.partitionBy("id").parquet(str(source))
    contents = {path: path.read_bytes() for path in source.rglob("*.parquet")}
    table.start_from(str(source)).append(create_hourly_df(spark, 2))
    assert ids(table.read_days([at(0).date()])) == [1, 2]
    table.replace(create_hourly_df(spark))
    assert {path: path.read_bytes() for path in source.rglob("*.parquet")} == contents


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    (old_file,) = table.append(create_hourly_df(spark, 1)).inputFiles()
    assert table.superseded() == []
    table.replace(create_hourly_df(spark, 2))
    (folder,) = table.superseded()
    assert folder in old_file and files.exists(spark, old_file)


def test_streamed_files_are_superseded_individually_and_only_after_commit(spark, table):
    for hour in (1, 2):
        create_hourly_df(spark, hour).coalesce(1).write.parquet(
            table.stream_folder, mode="append"
        )
    committed_file, _ = files.list_names(spark, table.stream_folder)
    table.append_streamed([committed_file], {})
    table.replace(table.read())
    assert table.superseded() == [f"{table.stream_folder}/{committed_file}"]


def test_table_can_be_moved(spark, table, tmp_path):
    table.append(create_hourly_df(spark, 1))
    new_path = Path(table.path).rename(tmp_path / "moved")
    assert ids(Table(spark, str(new_path), SCHEMA).read()) == [1]


def test_second_concurrent_writer_fails_on_commit_conflict(spark, table, monkeypatch):
    stale_writer = Table(spark, table.path, SCHEMA)
    start_commit = table.head()
    monkeypatch.setattr(stale_writer, "head", lambda: start_commit)
    table.append(create_hourly_df(spark, 2))
    with pytest.raises(FileExistsError):
        stale_writer.replace(create_hourly_df(spark, 1))
    assert ids(table.read()) == [2]


def test_table_set_is_published_atomically(spark, root):
    table_set = AtomicTableSet(spark, root)
    table_set.publish({"one": spark.range(1), "two": spark.range(2)})
    with pytest.raises(PySparkException):
        table_set.publish(
            {
                "one": spark.range(5),
                "two": spark.range(1).select(F.raise_error("stop").cast("int")),
            }
        )
    assert {name: df.count() for name, df in table_set.read().items()} == {
        "one": 1,
        "two": 2,
    }
    table_set.publish({"one": spark.range(3)})
    assert {name: df.count() for name, df in table_set.read().items()} == {"one": 3}


def test_envelopes_round_trip_through_json_lines(spark, root):
    payloads = [None, "", '{"name": "é\\n"}\r\n', "cut {", " "]
    envelopes = make_dataframe(
        spark,
        "raw_envelopes",
        [envelope(payload, at(2.5, microseconds=7)) for payload in payloads],
    )
    assert read_envelope_files(spark, root) is None
    write_envelope_files(envelopes, root)
    assert rows(read_envelope_files(spark, root)) == rows(envelopes)


def test_atomic_create_does_not_overwrite_existing_file(spark, root):
    files.create_text_atomically(spark, f"{root}/note", "é")
    with pytest.raises(FileExistsError):
        files.create_text_atomically(spark, f"{root}/note", "other")
    assert (files.list_names(spark, root), files.read_text(spark, f"{root}/note")) == (
        ["note"],
        "é",
    )


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert Path(scratch_folder(spark, "label")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_removes_only_data_materialised_within_context(spark):
    def input_files_exist(df) -> bool:
        return all(files.exists(spark, path) for path in df.inputFiles())

    outer_df = materialise(spark.range(1), "before")
    with tidy():
        scoped_dfs = materialise_all(one=outer_df, other=outer_df)
        assert all(map(input_files_exist, scoped_dfs))
    assert [
        input_files_exist(df)
        for df in (outer_df, *scoped_dfs, materialise(outer_df, "after"))
    ] == [True, False, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "label")
