from __future__ import annotations

import csv
import datetime as dt
from collections import Counter
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from cellwatch import runtime
from cellwatch.sources import schemas
from cellwatch.sources.batches import Batch, BatchConflictError
from cellwatch.sources.exports import export_csv, read_csv
from cellwatch.sources.readers import read_table
from cellwatch.sources.tables import DuplicateKeyError, Table
from tests.support import (
    assert_same_rows,
    day,
    get_physical_plan,
    stop_before_commit,
    values,
)


def read_ids(table):
    return values(table.read(), "id", order="id")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/numbers", "Some numbers, it's said", key=["id"])


def test_replace_can_read_from_same_table(spark, table):
    original_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert read_ids(table) == [10, 11, 12]
    assert values(original_df, "id", order="id") == [0, 1, 2]


def test_interrupted_or_failed_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with stop_before_commit("numbers"):
        table.replace(spark.range(9))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('bad row'), id) AS id")
        )
    assert read_ids(table) == [0, 1, 2]


def test_append_is_idempotent_for_replayed_batches(spark, table):
    for batch_id in (0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), Batch("loads", batch_id))
    table.append(spark.range(5, 6), Batch("corrections"))
    assert read_ids(table) == [0, 1, 5]


def test_out_of_order_append_is_applied_exactly_once(spark, table):
    for batch_id in (2, 0, 2, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch("loads", batch_id))
    assert read_ids(table) == [0, 1, 2]


def test_out_of_order_upsert_is_rejected(spark, table):
    table.upsert(spark.range(2), ["id"], Batch("runs", 2))
    with pytest.raises(BatchConflictError, match="comes after number 2"):
        table.upsert(spark.range(5), ["id"], Batch("runs", 1))
    assert read_ids(table) == [0, 1]


def test_repeated_merges_keep_single_scan_and_bounded_storage(spark, tmp_path):
    def merge_batch(writer, batch_id):
        days = spark.range(max(batch_id - 5, 0), batch_id + 1, 1, 1)
        batch_df = days.selectExpr("int(id) AS day", f"{batch_id} AS load")
        partitions = [str(day) for day in range(max(batch_id - 5, 0), batch_id + 1)]
        writer.merge(
            batch_df, lambda _, updates: updates, Batch("loads", batch_id), partitions
        )

    merge_batch(Table(spark, str(tmp_path), partition_by="day"), 0)
    (other_writer_dir,) = tmp_path.glob("data-*")
    daily_table = Table(spark, str(tmp_path), partition_by="day", keep_versions=1)
    for batch_id in range(1, 50):
        merge_batch(daily_table, batch_id)
    assert values(daily_table.read(), "load", order="day") == [
        min(day + 5, 49) for day in range(50)
    ]
    assert get_physical_plan(daily_table.read()).count("FileScan") == 1
    assert spark.read.parquet(*daily_table.read().inputFiles()).count() <= 4 * 50
    assert daily_table.superseded_folders() == [str(other_writer_dir)]


def test_duplicate_keys_are_rejected(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(DuplicateKeyError):
        table.append(spark.range(2, 5), Batch("loads"))
    with pytest.raises(DuplicateKeyError):
        table.replace(spark.range(2).selectExpr("bigint(NULL) AS id"))
    assert read_ids(table) == [0, 1, 2]


def test_second_commit_of_concurrent_writers_fails(spark, table):
    def build_with_concurrent_write():
        table.replace(spark.range(1))
        return spark.range(5)

    with pytest.raises(FileExistsError):
        table.materialize(build_with_concurrent_write, None)
    assert read_ids(table) == [0]


def test_write_with_declared_schema_resolves_columns_by_name(spark, tmp_path):
    typed_table = Table(
        spark, str(tmp_path), schema=StructType.fromDDL("b double, a long")
    )
    stored_df = typed_table.replace(spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"))
    assert (stored_df.dtypes, stored_df.first()) == (
        [("b", "double"), ("a", "bigint")],
        (2, 1),
    )
    with pytest.raises(AnalysisException):
        typed_table.replace(spark.sql("SELECT 1 AS a"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "day date, name string, n int")

    daily_table = Table(spark, str(tmp_path), partition_by="day")
    daily_table.replace(
        make_df((day(0), "a", 1), (day(1), "a", 1), (day(1), None, 1), (None, "a", 1))
    )
    old_files = daily_table.read([str(day(0))]).inputFiles()
    updates = make_df((day(1), None, 2), (None, "a", 2), (day(2), "a", 2))
    daily_table.upsert(updates, ["day", "name"], Batch("changes"))
    assert values(daily_table.read(), "n", order="day, name") == [2, 1, 2, 1, 2]
    assert daily_table.read([None]).count() == 1
    assert daily_table.read([str(day(0))]).inputFiles() == old_files


def test_register_publishes_description_to_catalog(spark, table):
    table.replace(spark.range(3))
    Table(spark, table.path).register("some_numbers")
    assert (
        spark.catalog.getTable("some_numbers").description == "Some numbers, it's said"
    )
    assert (
        read_table(spark, "some_numbers").count()
        == read_table(spark, table.path).count()
        == 3
    )


def test_catalog_view_reflects_commits_from_any_writer(spark, tmp_path):
    def make_df(n_days, n):
        return spark.range(n_days).selectExpr("int(id) AS day", f"{n} AS n")

    Table(spark, str(tmp_path), "Counts", partition_by="day", name="followed").replace(
        make_df(3, 1)
    )
    other_writer = Table(spark, str(tmp_path), partition_by="day")
    other_writer.upsert(make_df(1, 2), ["day"], Batch("changes"))
    assert values(spark.table("followed"), "n", order="day") == [2, 1, 1]
    other_writer.replace(make_df(1, 3).withColumnRenamed("n", "renamed"))
    assert spark.sql("SELECT renamed FROM followed").collect() == [(3,)]
    assert spark.catalog.getTable("followed").description == "Counts"


def test_reading_missing_table_fails(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_schema_mismatch_reports_all_errors(spark):
    invalid_df = spark.sql("SELECT 1 AS MTT_RK_12")
    message = "idnt_comp_fact .* missing; mtt_rk_12 .* double but is int"
    with pytest.raises(schemas.SchemaMismatchError, match=message):
        schemas.check_schema(invalid_df, schemas.RISK_SCHEMA)


def test_csv_export_round_trips_exactly(spark, tmp_path):
    alphabet = ';"\\\n\r\t #,N\xe9\xa0\x00\ufeff\u2028'
    texts = [
        None,
        *("".join(chars) for n in range(4) for chars in product(alphabet, repeat=n)),
    ]
    numbers = cycle(
        [None, 0.1 + 0.2, -0.0, 5e-324, 1.7e308, float("inf"), float("-inf")]
    )
    rows = list(zip(texts, numbers, texts))
    df = spark.createDataFrame(rows, "first string, number double, last string")
    exported_df = export_csv(df, str(tmp_path))
    assert Counter(repr(tuple(row)) for row in exported_df.collect()) == Counter(
        map(repr, rows)
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    export_csv(spark.range(5), str(tmp_path))
    rows = [('A;"B"', dt.date(2021, 8, 2))]
    df = spark.createDataFrame(rows, "name string, day date").coalesce(1)
    (file_uri,) = export_csv(df, str(tmp_path)).inputFiles()
    with open(file_uri.removeprefix("file://"), encoding="utf-8", newline="") as file:
        assert list(csv.reader(file, delimiter=";")) == [
            ["name", "day"],
            ['A;"B"', "2021-08-02"],
        ]
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)
    assert (
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True).count()
        == 1
    )


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(5), f"{tmp_path}/export")
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        export_csv(failing_df, f"{tmp_path}/export")
    assert spark.read.csv(f"{tmp_path}/export", header=True).count() == 5


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not an earlier output"):
        export_csv(spark.range(5), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in runtime.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_removes_only_files_staged_in_its_scope(spark):
    outer_df = runtime.stage(spark.range(3))
    with runtime.scratch():
        files = runtime.stage(spark.range(3)).inputFiles()
    assert not any(Path(file.removeprefix("file://")).exists() for file in files)
    assert outer_df.count() == 3
