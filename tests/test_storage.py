"""Tests for shared storage, keyed table upserts and CSV exports."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from obralens.operators import joins
from obralens.session import (
    RUNTIME_SETTINGS,
    run_concurrently,
    session_settings,
    apply_runtime_settings,
)
from obralens.sources import storage
from obralens.sources.csv_export import exported
from obralens.sources.keyed_table import KeyedTable
from tests.support import (
    sort_rows,
    get_physical_plan,
    count_shuffled_records,
    table,
    collect_sorted_tuples,
)

KEY_VALUE_SCHEMA = "k string, v int"


def test_work_folders_and_checkpoints_use_configured_shared_folder(spark):
    folder = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert storage.new_work_folder(spark, "job").startswith(f"{folder}/job-")
    storage.checkpoint_reliably(spark.range(3))
    assert any(Path(folder).glob("*/rdd-*"))


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.SHARED_FOLDER_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("write", [storage.stored, exported])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_large_rows_do_not_create_oversized_row_groups(spark, tmp_path):
    half_mb_expr = (
        "array_join(transform(sequence(1, 8192), n -> sha2(id || '/' || n, 256)), '')"
    )
    df = spark.range(12, numPartitions=1).selectExpr(f"{half_mb_expr} AS text")
    with session_settings(spark, {"parquet.block.size": str(2 * 2**20)}):
        storage.stored(df, str(tmp_path))
    assert pq.read_metadata(next(tmp_path.glob("*.parquet"))).num_row_groups >= 3


def test_read_file_enforces_max_bytes(spark, tmp_path):
    path = f"file://{tmp_path}/a folder/model"
    storage.write_file(spark, path, [b"\x00", b"\xff"])
    assert storage.read_file(spark, path, max_bytes=2) == b"\x00\xff"
    with pytest.raises(ValueError, match="over 1 bytes"):
        storage.read_file(spark, path, max_bytes=1)


def test_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.obralens.x": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.obralens.x", None) is None


def test_runtime_settings_apply_defaults_without_overriding_user_values(spark):
    user_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    unset_key = "spark.sql.codegen.hugeMethodLimit"
    session = spark.newSession()
    session.conf.set(user_key, "false")
    apply_runtime_settings(session)
    assert (session.conf.get(user_key), session.conf.get(unset_key)) == (
        "false",
        RUNTIME_SETTINGS[unset_key],
    )


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(spark, tmp_path):
    keyed_table, expected = KeyedTable(spark, str(tmp_path), ["k"], max_changes=3), []
    batches = [
        [("a", 1), ("a", 2), ("b", 1), (None, 1)],
        [("a", 3)],
        [(None, 2), ("a", 4), ("a", 5)],
        [],
        [("c", 1)],
        [("b", None)],
    ]
    for batch in batches:
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, batch))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert collect_sorted_tuples(keyed_table.read()) == sort_rows(expected)
    assert len(list(tmp_path.glob("*-full"))) == 2
    assert collect_sorted_tuples(
        keyed_table.absent(table(spark, KEY_VALUE_SCHEMA, [(None, 0), ("z", 0)]))
    ) == [("z", 0)]


def test_empty_upsert_is_noop_and_small_upserts_do_not_rewrite_large_snapshot(
    spark, tmp_path
):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    keyed_table.replace(
        spark.range(200_000).selectExpr("string(id) AS k", "hash(id) AS v")
    )
    keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, []))
    assert len(list(tmp_path.iterdir())) == 1

    for batch_id in range(20):
        keyed_table.upsert(
            table(
                spark,
                KEY_VALUE_SCHEMA,
                [("0", batch_id), (f"new {batch_id}", batch_id)],
            )
        )
    assert len(list(tmp_path.glob("*-full"))) == 1
    input_folders = {Path(file).parent for file in keyed_table.read().inputFiles()}
    assert len(input_folders) <= keyed_table.max_changes
    assert keyed_table.read().count() == 200_020
    assert collect_sorted_tuples(keyed_table.read().where("k IN ('0', 'new 3')")) == [
        ("0", 19),
        ("new 3", 3),
    ]


def test_read_for_filters_by_key_only_for_broadcastable_batches(
    at_scale, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(at_scale, str(tmp_path), ["k"])
    keyed_table.replace(
        table(at_scale, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), (None, 1)])
    )
    batch_df = table(at_scale, KEY_VALUE_SCHEMA, [("a", 0), (None, 0), ("z", 0)])
    assert "Exchange hashpartitioning" not in get_physical_plan(
        keyed_table.read_for(batch_df)
    )

    keyed_table.upsert(table(at_scale, KEY_VALUE_SCHEMA, [("a", 2), ("c", 2)]))
    assert collect_sorted_tuples(keyed_table.read_for(batch_df)) == [
        (None, 1),
        ("a", 2),
    ]

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(keyed_table.read_for(batch_df))
    assert collect_sorted_tuples(
        keyed_table.read_for(batch_df)
    ) == collect_sorted_tuples(keyed_table.read())
    assert collect_sorted_tuples(keyed_table.absent(batch_df)) == [("z", 0)]


@pytest.mark.parametrize(
    ("max_bytes", "most_shuffled"), [(2**20, 100), (10_000, 5_000)]
)
def test_full_read_does_not_shuffle_snapshot(
    at_scale, tmp_path, monkeypatch, max_bytes, most_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    keyed_table = KeyedTable(at_scale, str(tmp_path), ["k"])
    keyed_table.replace(at_scale.range(100_000).selectExpr("string(id) AS k", "1 AS v"))
    keyed_table.upsert(
        at_scale.range(99_000, 101_000).selectExpr("string(id) AS k", "2 AS v")
    )
    assert (
        count_shuffled_records(at_scale, lambda: keyed_table.read().count())
        < most_shuffled
    )
    assert collect_sorted_tuples(keyed_table.read().groupBy("v").count()) == [
        (1, 99_000),
        (2, 2_000),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["k"])
    with pytest.raises(storage.MissingTableError):
        keyed_table.read()
    keyed_table.replace(table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(4).selectExpr("'a' AS k", "int(raise_error('lost')) AS v")
    with pytest.raises(Exception, match="lost"):
        keyed_table.replace(failing_df)
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 1)]
    keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_sorted_tuples(keyed_table.read()) == [("a", 1), ("b", 2)]


def test_csv_export_round_trips_all_values(spark, tmp_path):
    texts = ["007", "año, 🚧", "a\nb", "a\r\nb", "a\rb", "C:\\", '8" x', "#1", " a "]
    texts += ["null", "\\N", None]
    rows = [
        (text, 0.1 + i * 1e10, date(2000, 1, i + 1)) for i, text in enumerate(texts)
    ]
    rows.append((None, None, None))
    exported(table(spark, "t string", [("stale",)]), str(tmp_path / "out"))
    exported_df = exported(
        table(spark, "t string, x double, day date", rows), str(tmp_path / "out")
    )
    assert collect_sorted_tuples(exported_df) == sort_rows(rows)

    csv_reader_values = []
    for part_path in (tmp_path / "out").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            csv_reader_values += [record["t"] for record in csv.DictReader(csv_file)]
    assert sorted(csv_reader_values) == sorted(row[0] or "" for row in rows)
