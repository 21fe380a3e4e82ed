from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from cardwatch.operators import upserts
from cardwatch.sources import folders, relational
from cardwatch.sources.history import StoreHistory
from cardwatch.sources.relational import RelationalStore
from cardwatch.sources.tables import load
from cardwatch.sources.versioned import VersionedTable, publish
from tests.builders import (
    INF,
    NAN,
    EDGE_CASE_IDS,
    at,
    make_dataframe,
    logged,
    place,
    make_stored_transaction,
)
from tests.support import index_by, collect_rows

ID = "transaction_id"


def make_log_df(spark, rows):
    return make_dataframe(spark, "scored_transactions", rows)


def test_republish_replaces_table_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for row_count in (5, 4, 3):
        assert publish(spark.range(row_count), str(tmp_path)).count() == row_count
    assert len(os.listdir(tmp_path)) == 4


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8, numPartitions=4).filter(
                F.assert_true(F.col("id") < 7).isNull()
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(8))
    assert table.read().count() == 8


def test_table_instance_deletes_only_its_own_superseded_layers(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).append(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for row_count in range(4):
        table.replace(spark.range(row_count))
    assert sorted(int(name.partition("-")[0]) for name in os.listdir(tmp_path)) == [
        0,
        3,
        4,
    ]


@pytest.mark.parametrize("open_store", [RelationalStore.temporary])
def test_out_of_order_upsert_does_not_overwrite_newer_payload(
    spark, tmp_path, open_store
):
    store = open_store(spark, str(tmp_path))
    batches = [
        [(5, 3, "a"), (5, 3, "b")],
        [(4, 3, "a"), (9, 1, "b"), (1, 4, "b")],
        [(9, 2, "a")],
    ]
    for batch in batches:
        store.upsert(
            make_log_df(
                spark, [logged(*row, user_id=f"{row[1]}.{row[0]}") for row in batch]
            )
        )
    stored = {
        txn_id: (row["user_id"], row["ingest_ts"])
        for txn_id, row in index_by(ID, store.read()).items()
    }
    assert stored == {"a": ("3.5", at(2000)), "b": ("4.1", at(1000))}


def test_history_loads_incrementally_ignores_replays_and_supports_as_of_queries(
    spark, tmp_path
):
    amounts = [10.0, 20.0, 20.0, 10.0, None]
    rows = [
        logged(batch_id, batch_id, "a", transaction_value=value)
        for batch_id, value in enumerate(amounts, 1)
    ]
    history = StoreHistory(spark, str(tmp_path))
    history.start(
        make_dataframe(
            spark, "stored_transactions", [make_stored_transaction("a", 500)]
        )
    )
    for batch in (rows[:3], [*rows[3:], logged(6, 5, "b")], rows):
        history.extend(make_log_df(spark, batch))
    columns = (ID, "version", "seq", "valid_from", "valid_to", "transaction_value")
    assert [
        tuple(row.values())
        for row in collect_rows(history.read().orderBy(ID, "version").select(*columns))
    ] == [
        ("a", 1, None, at(500), at(2000), 10.0),
        ("a", 2, 2, at(2000), at(4000), 20.0),
        ("a", 3, 4, at(4000), at(5000), 10.0),
        ("a", 4, 5, at(5000), None, None),
        ("b", 1, 6, at(5000), None, 10.0),
    ]
    snapshots = {
        time: index_by(ID, history.as_of(time), "transaction_value")
        for time in (499, 1999, 2000, 5000)
    }
    assert snapshots == {
        499: {},
        1999: {"a": 10.0},
        2000: {"a": 20.0},
        5000: {"a": None, "b": 10.0},
    }


def test_updates_can_overwrite_with_null_and_replays_count_as_unchanged(spark):
    amounts = [10.0, 10.0, NAN, NAN, None]
    rows = [
        logged(-batch_id, batch_id, "id", transaction_value=value)
        for batch_id, value in enumerate(amounts, 1)
    ]
    log_df = make_log_df(spark, rows)
    empty_df = make_dataframe(spark, "stored_transactions", [])
    (merged_row,) = collect_rows(upserts.merge_log(empty_df, log_df))
    assert (merged_row["transaction_value"], merged_row["ingest_ts"]) == (
        None,
        at(1000),
    )
    stats = sorted(
        map(tuple, upserts.write_stats(empty_df, log_df).drop("docs").collect())
    )
    assert stats == [
        (1, 1, 0, 0, 1),
        (2, 0, 0, 1, 1),
        (3, 0, 1, 0, 2),
        (4, 0, 0, 1, 2),
        (5, 0, 1, 0, 3),
    ]


def test_sql_store_preserves_strings_and_stores_non_finite_numbers_as_null(
    spark, tmp_path
):
    ids = [txn_id for txn_id in EDGE_CASE_IDS if txn_id] + ["x" * 40_000, "it's"]
    store = RelationalStore.temporary(spark, str(tmp_path))
    store.upsert(
        make_log_df(
            spark,
            [logged(seq, 1, txn_id) for seq, txn_id in enumerate([None, "", *ids])],
        )
    )
    updates = {
        "transaction_value": NAN,
        "location": place(INF, 1.5),
        "anomaly": None,
        "user_id": None,
    }
    for _ in range(2):
        store.upsert(
            make_log_df(
                spark,
                [
                    logged(seq, 2, txn_id, card_id=txn_id, **updates)
                    for seq, txn_id in enumerate(ids)
                ],
            )
        )
    columns = (
        "card_id",
        "user_id",
        "latitude",
        "longitude",
        "transaction_value",
        "anomaly",
        "ingest_ts",
    )
    stored = {
        txn_id: [row[column] for column in columns]
        for txn_id, row in index_by(ID, store.read()).items()
    }
    assert stored == {
        txn_id: [txn_id, None, None, 1.5, None, None, at(1000)] for txn_id in ids
    }


def test_failed_merge_rolls_back_and_can_be_retried(spark, tmp_path, monkeypatch):
    store = RelationalStore.temporary(spark, str(tmp_path))
    store.upsert(make_log_df(spark, [logged(1, 1, "old")]))
    batch_df = make_log_df(
        spark, [logged(2, 2, "old", card_id="changed"), logged(3, 2, "new")]
    )
    original_execute = relational._execute

    def fail_after_merge(connection, sql: str) -> None:
        original_execute(connection, sql)
        if sql.startswith("merge"):
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(relational, "_execute", fail_after_merge)
        store.upsert(batch_df)
    assert index_by(ID, store.read(), "card_id") == {"old": "card"}
    store.upsert(batch_df)
    assert index_by(ID, store.read(), "card_id") == {"old": "changed", "new": "card"}


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="table name"):
        RelationalStore(spark, "jdbc:derby:unused", "t; drop table t")


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = folders.materialize(spark.range(3))
    with folders.scratch_scope():
        files = folders.materialize(outer_df).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    assert outer_df.count() == 3 and not any(
        folders.exists(spark, file) for file in files
    )


def test_scratch_folder_falls_back_to_warehouse_without_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        lambda _, name, default=None: settings.get(name, default),
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert folders.make_scratch_folder(spark, "test").startswith(str(tmp_path))


def test_embedded_database_requires_local_mode(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match=relational.URL_SETTING):
        RelationalStore.temporary(spark, str(tmp_path))
