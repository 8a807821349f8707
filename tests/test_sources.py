"""Test export readers and table storage. All file contents are synthetic."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds

from funnelwright.sources import warehouse
from funnelwright.sources.exports import MULTI_LINE_SETTING, ExportError, read_export
from funnelwright.sources.files import Folder
from funnelwright.sources.scratch import (
    CHECKPOINT_SETTING,
    get_scratch_root,
    ship_package,
    staged,
)
from funnelwright.sources.warehouse import (
    CHANGE_COLUMN,
    DELETE,
    INSERT,
    Layout,
    Warehouse,
)
from tests.samples import add_export_file, make_export_df, table


@pytest.fixture
def scores(spark, tmp_path):
    return Warehouse(spark, tmp_path)["scores"]


@pytest.fixture
def setting(spark):
    config_keys = []
    yield lambda key, value: (config_keys.append(key), spark.conf.set(key, value))
    for key in config_keys:
        spark.conf.unset(key)


def rows(spark, *records):
    return table(spark, "name string, score int", records)


def contents(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda row: row[1])


def test_csv_reader_matches_columns_by_name_and_preserves_strings(
    spark, tmp_path, setting
):
    setting(MULTI_LINE_SETTING, True)
    lines = [
        "\ufeffflag_name,extra,user_id,exposed_at",
        '"a,""b""",x, u1 ,2024-06-01T10:00:00+02',
        '"",x,,',
        '"two\nlines",x,back\\slash,1717234200000',
    ]
    (tmp_path / "raw_feature_flags.csv").write_text("\n".join(lines), encoding="utf-8")
    assert read_export(spark, tmp_path, "raw_feature_flags").collect() == [
        (" u1 ", 'a,"b"', datetime(2024, 6, 1, 8)),
        (None, "", None),
        ("back\\slash", "two\nlines", datetime(2024, 6, 1, 9, 30)),
    ]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "20k")
    lines = "".join(f'u{i},"a,b",2024-06-01\n' for i in range(5000))
    (tmp_path / "raw_feature_flags.csv").write_text(
        f"user_id,flag_name,exposed_at\n{lines}"
    )
    by_partition = read_export(spark, tmp_path, "raw_feature_flags").groupBy(
        spark_partition_id()
    )
    row_counts = [
        count for _, count in by_partition.agg(F.count("exposed_at")).collect()
    ]
    assert len(row_counts) > 3 and sum(row_counts) == 5000


def test_multiline_csv_value_is_rejected_by_default(spark, tmp_path):
    (tmp_path / "raw_feature_flags.csv").write_text(
        'user_id,flag_name,exposed_at\nu1,"a\nb",\n'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_export(spark, tmp_path, "raw_feature_flags").select("user_id").collect()


@pytest.mark.parametrize(
    "column", ["invoice_id", "entry_id", "billed_on", "amount", "recorded_at"]
)
def test_missing_column_error_identifies_later_part_file(spark, tmp_path, column):
    add_export_file(tmp_path, "raw_invoices", [{"entry_id": 1}])
    export_dir = tmp_path / "raw_invoices.parquet"
    assert read_export(spark, tmp_path, "raw_invoices").count() == 1
    pq.write_table(
        pq.read_table(export_dir).drop_columns(column), export_dir / "part-1.parquet"
    )
    with pytest.raises(ExportError, match=f"{column} is missing from .*part-1.parquet"):
        read_export(spark, tmp_path, "raw_invoices")


@pytest.mark.parametrize("text", ["2024", "2024-06", "2024-06-01 junk", "2024-02-30"])
def test_partial_or_invalid_dates_are_rejected(spark, tmp_path, text):
    csv_path = tmp_path / "currency_rates.csv"
    csv_path.write_text("currency,rate_date,usd_rate\nEUR, 2024-6-1 ,1\n")
    assert read_export(spark, tmp_path, "currency_rates").first().rate_date == date(
        2024, 6, 1
    )
    csv_path.write_text(f"currency,rate_date,usd_rate\nEUR,{text},1\n")
    with pytest.raises(PySparkException, match=f"rate_date is not a date: {text}"):
        read_export(spark, tmp_path, "currency_rates").collect()


def test_error_identifies_missing_export_or_column(spark, tmp_path):
    (tmp_path / "raw_feature_flags.csv").write_text("user_id,flag_name\nu1,beta\n")
    with pytest.raises(ExportError, match="exposed_at"):
        read_export(spark, tmp_path, "raw_feature_flags")
    with pytest.raises(ExportError, match="raw_users"):
        read_export(spark, tmp_path, "raw_users")


def test_load_fails_when_value_cannot_be_cast_to_schema_type(spark, tmp_path):
    (tmp_path / "raw_feature_flags.csv").write_text(
        "user_id,flag_name,exposed_at\nu1,beta,soon\n"
    )
    with pytest.raises(
        PySparkException, match="exposed_at is not a timestamp_ntz: soon"
    ):
        read_export(spark, tmp_path, "raw_feature_flags").collect()


def test_reads_exports_from_catalog_tables(spark):
    flags_df = make_export_df(spark, "raw_feature_flags", [{"user_id": "u1"}])
    tz_aware_df = flags_df.withColumn("exposed_at", timestamp_seconds(lit(3600)))
    tz_aware_df.createOrReplaceGlobalTempView("raw_feature_flags")
    result_df = read_export(spark, "catalog:global_temp", "raw_feature_flags")
    assert result_df.collect() == [("u1", None, datetime(1970, 1, 1, 1))]


def test_upserts_and_deletes_apply_in_order_and_match_null_keys(spark, scores):
    scores.replace(rows(spark, ("a", 1), ("a", 2), (None, 3), ("b", 4)))
    scores.upsert(rows(spark, ("a", 5), (None, 6), ("c", 7)), ["name"])
    changes = [("c", None, DELETE), ("a", None, DELETE), ("a", 8, INSERT)]
    scores.apply(
        table(spark, f"name string, score int, {CHANGE_COLUMN} string", changes),
        ["name"],
    )
    scores.append(rows(spark, ("c", 9)))
    assert contents(scores.read()) == [("b", 4), (None, 6), ("a", 8), ("c", 9)]


def test_failed_write_leaves_table_unchanged(spark, scores):
    scores.replace(rows(spark, ("a", 1)), progress={"day": 1})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        scores.replace(
            rows(spark, ("b", 1), ("c", 0)).withColumn("score", 1 / col("score"))
        )
    assert (contents(scores.read()), scores.progress()) == ([("a", 1)], {"day": 1})


def test_readers_have_snapshot_isolation(spark, scores):
    first_df = scores.replace(rows(spark, ("a", 1)))
    second_df = scores.replace(rows(spark, ("b", 2)))
    assert (contents(first_df), contents(second_df)) == ([("a", 1)], [("b", 2)])


def test_table_is_compacted_when_change_folders_exceed_limit(
    spark, scores, monkeypatch
):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_FOLDERS", 1)
    scores.replace(rows(spark, ("a", 1), ("b", 2)), Layout("name", "score"))
    for score in (3, 4):
        scores.upsert(rows(spark, ("a", score)), ["name"], {"last": score})
    assert (contents(scores.read()), scores.progress()) == (
        [("b", 2), ("a", 4)],
        {"last": 4},
    )

    active_files = scores.read().inputFiles()
    unused = scores.unused_folders()
    assert len(unused) == 3
    assert all(
        "/name=" in file and folder not in file
        for file in active_files
        for folder in unused
    )


def test_layout_writes_each_cluster_to_one_sorted_file_per_partition(
    spark, scores, as_if_large, monkeypatch
):
    monkeypatch.setattr(warehouse, "EXPECTED_PARTITIONS", 1)
    unsorted_df = rows(spark, *((name, i % 20) for i in range(100) for name in "ab"))
    stored_df = scores.replace(unsorted_df, Layout("name", "score"))
    files = [
        pq.ParquetFile(file.removeprefix("file://")) for file in stored_df.inputFiles()
    ]
    scores_per_file = [file.read()["score"].to_pylist() for file in files]
    assert len(scores_per_file) > 2
    assert all(values == sorted(values) for values in scores_per_file)
    assert sum(len(set(values)) for values in scores_per_file) == 2 * 20


def test_small_upserts_do_not_rewrite_large_table(spark, scores, monkeypatch):
    monkeypatch.setattr(warehouse, "MAX_CHANGE_FOLDERS", 1)
    snapshot_df = scores.replace(
        rows(spark, *((f"n{score}", score) for score in range(5000)))
    )
    for score in (-1, -2):
        scores.upsert(rows(spark, ("n0", score)), ["name"])
    assert set(snapshot_df.inputFiles()) < set(scores.read().inputFiles())
    keys_df = rows(spark, ("n0", None), ("n1", None)).select("name")
    assert contents(scores.read(among=keys_df)) == [("n0", -2), ("n1", 1)]


def test_stored_tables_can_be_queried_by_name(spark, scores, tmp_path):
    scores.replace(rows(spark, ("a", 1), ("b", 2)))
    Warehouse(spark, tmp_path).register_views()
    assert spark.sql("SELECT sum(score) FROM scores").first()[0] == 3


@pytest.mark.parametrize("layout", [None, Layout("name", "score")])
def test_new_session_reads_latest_version_of_published_table(
    spark, scores, tmp_path, layout
):
    def read_published_rows() -> list[tuple]:
        published_df = spark.newSession().table("games.scores")
        assert published_df.dtypes == [("name", "string"), ("score", "int")]
        return contents(published_df)

    scores.replace(rows(spark), layout)
    Warehouse(spark, tmp_path).publish("games")
    assert read_published_rows() == []
    scores.replace(rows(spark, ("a", 1), ("z", 2)), layout)
    scores.replace(rows(spark, ("a", 3), (None, 4), ("b", 5)), layout)
    assert read_published_rows() == [("a", 3), (None, 4), ("b", 5)]
    for score in (6, 8):
        scores.upsert(rows(spark, ("a", score), (None, score + 1)), ["name"])
    scores.apply(
        rows(spark, ("b", None)).withColumn(CHANGE_COLUMN, lit(DELETE)), ["name"]
    )
    assert read_published_rows() == [("a", 8), (None, 9)]


def test_second_writer_cannot_overwrite_commit(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("commit", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commit", "second")
    assert folder.read_text("commit") == "first"


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark, rows(spark, ("a", 1))) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.exists()


def test_package_is_distributed_once_via_scratch_directory(spark):
    for _ in range(2):
        ship_package(spark)
    (archive,) = [
        Path(file.removeprefix("file:")) for file in spark.sparkContext.listFiles
    ]
    assert archive.is_relative_to(get_scratch_root(spark).removeprefix("file:"))
    assert "funnelwright/sources/scratch.py" in ZipFile(archive).namelist()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_scratch_root(session) == "hdfs:///shared/app-1"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
