"""Tests for source table loading, scratch storage, versioned outputs and keyed tables."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart import load_catalog_tables, load_tables, user_feature_mart
from ordermart.config import ALL_REGIONS_CONFIG
from ordermart.operators.frames import create_small_df
from ordermart.session import session_settings
from ordermart.sources import keyed_table
from ordermart.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from ordermart.sources.schemas import ITEMS, ORDERS, PAYMENTS, SCHEMAS
from ordermart.sources.scratch import materialize, release, get_shared_folder
from ordermart.sources.tables import (
    SourceSchemaError,
    store_bucketed_tables,
    table_path,
)
from ordermart.sources.versions import VersionedOutput, read_table, store_table
from tests.marketplaces import worked_example
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    scanned_files,
    stopped_before_commit,
    collect_tuples,
)


def write_example_with_column_type(
    folder: Path, table: str, column: str, stored_as: pa.DataType | None
) -> str:
    """Write the worked example with one column cast to `stored_as`, or dropped if that is None."""
    path = table_path(worked_example().write(folder), table)
    source_table = pq.read_table(path)
    modified_table = source_table.drop_columns(column)
    if stored_as is not None:
        modified_table = modified_table.append_column(
            column, source_table[column].cast(stored_as)
        )
    pq.write_table(modified_table, path)
    return str(folder)


@pytest.mark.parametrize(
    "table, column, stored_as",
    [
        (ITEMS, "price", None),
        (ITEMS, "price", pa.float64()),
        (ITEMS, "price", pa.decimal128(18, 4)),
        (PAYMENTS, "payment_sequential", pa.int64()),
        (ORDERS, "order_purchase_ts", pa.string()),
    ],
)
def test_schema_error_names_missing_or_incompatible_column(
    spark, tmp_path, table, column, stored_as
):
    tables = load_tables(
        spark, write_example_with_column_type(tmp_path, table, column, stored_as)
    )
    with pytest.raises(SourceSchemaError, match=f"table {table}: column {column} is"):
        tables.verify()


def test_schema_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SourceSchemaError, match="table order_items"):
        load_tables(spark, tmp_path).table(ITEMS)


@pytest.mark.parametrize(
    "table, column, stored_as",
    [
        (ITEMS, "price", pa.decimal128(7, 1)),
        (PAYMENTS, "payment_sequential", pa.int16()),
        (ORDERS, "order_purchase_ts", pa.timestamp("ms", "UTC")),
    ],
)
def test_narrower_type_is_upcast_losslessly(
    spark, data_dirs, tmp_path, table, column, stored_as
):
    upcast_df = load_tables(
        spark, write_example_with_column_type(tmp_path, table, column, stored_as)
    ).table(table)
    assert upcast_df.schema == SCHEMAS[table]
    assert collect_tuples(upcast_df) == collect_tuples(
        load_tables(spark, data_dirs["example"]).table(table)
    )


def test_loads_tables_from_catalog(spark, data_dirs):
    payments_df = load_tables(spark, data_dirs["example"]).payments
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    payments_df.selectExpr(
        "1 AS extra", *reversed(payments_df.columns)
    ).write.saveAsTable("shop.paid")
    tables = load_catalog_tables(spark, "shop", order_payments="paid")
    assert collect_tuples(tables.payments) == collect_tuples(payments_df)


def test_mart_from_bucketed_tables_shuffles_only_orders(spark, data_dirs):
    tables = load_tables(spark, data_dirs["messy"])
    spark.sql("CREATE DATABASE bucketed")
    store_bucketed_tables(tables, "bucketed", buckets=8)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mart_df = user_feature_mart(
            load_catalog_tables(spark, "bucketed"), ALL_REGIONS_CONFIG
        )
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((\w+)", get_physical_plan(mart_df)
        )
    assert shuffle_keys == ["user_id", "order_id", "buyer_id"]
    assert_same_rows(
        collect_tuples(mart_df),
        collect_tuples(user_feature_mart(tables, ALL_REGIONS_CONFIG)),
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    stored_df = store_table(spark.range(3), tmp_path)
    folder = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    release(stored_df, scratch_df.where("id > 0"))
    assert folder.exists()
    release(scratch_df)
    assert not folder.exists() and stored_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path)
    store_table(spark.range(2), tmp_path)
    with stopped_before_commit(tmp_path.name):
        store_table(spark.range(5), tmp_path)
    assert read_table(spark, tmp_path).count() == 2
    store_table(spark.range(7), tmp_path)
    assert read_table(spark, tmp_path).count() == 7


def test_store_table_preserves_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "note.txt"
    unrelated_file.write_text("not ours")
    for row_count in (1, 2):
        store_table(spark.range(row_count), tmp_path)
    assert unrelated_file.read_text() == "not ours"


@pytest.mark.parametrize("max_change_share", [0.0, 1e9], ids=["rewriting", "folding"])
def test_keyed_table_matches_dict_semantics(
    spark, tmp_path, monkeypatch, max_change_share
):
    monkeypatch.setattr(keyed_table, "_MAX_CHANGE_SETS", 3)
    monkeypatch.setattr(keyed_table, "_MAX_CHANGE_SHARE", max_change_share)
    rng = random.Random(1)
    keys = [None, "", *"abcdef"]
    expected = {}
    for batch_id in range(8):
        delete_keys, upsert_keys = rng.sample(keys, 3), rng.sample(keys, 3)
        table = KeyedTable(spark, tmp_path, ["key"])
        table.upsert(
            create_small_df(
                spark, [(key, batch_id) for key in upsert_keys], "key string, value int"
            ),
            batch_id,
            removing=create_small_df(
                spark, [(key,) for key in delete_keys], "key string"
            ),
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, batch_id)
        rows = collect_tuples(table.read())
        assert (len(rows), dict(rows)) == (len(expected), expected)

    active_versions = {Path(file).parent.name for file in table.read().inputFiles()}
    unused_versions = {
        Path(folder).name for folder in VersionedOutput(spark, tmp_path).unused()
    }
    assert len(active_versions) <= 3
    assert (
        unused_versions
        == {folder.name for folder in tmp_path.iterdir()} - active_versions
    )
    lookup_keys_df = create_small_df(
        spark, [(key,) for key in keys[:4] * 2], "key string"
    )
    actual = dict(collect_tuples(table.read(matching=lookup_keys_df)))
    assert actual == {key: value for key, value in expected.items() if key in keys[:4]}


def test_upsert_ignores_replayed_batch(spark, tmp_path):
    for batch_id, value in [(0, "first"), (1, "second"), (1, "again"), (0, "stale")]:
        batch_df = create_small_df(spark, [("a", value)], "key string, value string")
        KeyedTable(spark, tmp_path, ["key"]).upsert(batch_df, batch_id)
    assert collect_tuples(KeyedTable(spark, tmp_path, ["key"]).read()) == [
        ("a", "second")
    ]


def test_lookup_scans_only_matching_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "40000")

    def build_key_value_df(ids_df, multiplier: int):
        return ids_df.selectExpr("nullif(id, 0) AS key", f"{multiplier} * id AS value")

    table = KeyedTable(session, tmp_path, ["key"])
    table.create(build_key_value_df(session.range(60_000), 1))
    table.upsert(
        build_key_value_df(session.range(0, 60_000, 2), -1),
        1,
        removing=build_key_value_df(session.range(3, 4), 1),
    )
    table.upsert(build_key_value_df(session.range(4, 5), 10), 2)

    matched_df = table.read(
        matching=build_key_value_df(session.range(5), 1).select("key")
    )
    assert dict(collect_tuples(matched_df)) == {None: 0, 1: 1, 2: -2, 4: 40}
    single_key_df = table.read(
        matching=build_key_value_df(session.range(1), 1).select("key")
    )
    assert 0 < len(scanned_files(single_key_df)) <= len(scanned_files(table.read())) / 4
    assert (
        table.read(
            matching=build_key_value_df(session.range(0), 1).select("key")
        ).count()
        == 0
    )
    assert table.read().count() == 59_999
    with pytest.raises(ValueError, match="upserts"):
        read_table(session, tmp_path)


def test_lookup_prunes_buckets_after_empty_upsert(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "300")
    source_df = session.range(0, 100, 1, 1).selectExpr("id AS key", "-id AS value")
    table = KeyedTable(session, tmp_path, ["key"])
    table.create(source_df)
    table.upsert(source_df.limit(0), 1)

    matched_df = table.read(matching=source_df.where("key = 7").select("key"))
    assert (matched_df.columns, collect_tuples(matched_df)) == (
        ["key", "value"],
        [(7, -7)],
    )
    assert len(scanned_files(matched_df)) == 1 < len(matched_df.inputFiles())
