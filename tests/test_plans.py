"""Maintenance job tests: interruptions, restarts, replays and out-of-order changes."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ordermart import Marketplace, MartConfig, load_tables, user_feature_mart
from ordermart.config import ALL_REGIONS_CONFIG
from ordermart.mart.reports import PUBLISHED_REPORTS
from ordermart.mart.storage import (
    MART_SCHEMA,
    durations_as_seconds,
    publish_mart_table,
    read_mart,
)
from ordermart.plans import refresh
from ordermart.plans.erasure import MART, erase_inactive_customers
from ordermart.plans.order_feed import StoredOrders, apply_changes
from ordermart.plans.publish import publish_mart_and_reports
from ordermart.plans.refresh import RefreshedMart
from ordermart.plans.snapshots import MartSnapshots, quarter_starts
from ordermart.sources.keyed_table import BUCKET_BYTES_SETTING
from ordermart.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, USERS
from ordermart.sources.tables import SourceSchemaError, table_path
from ordermart.sources.versions import read_table
from tests.marketplaces import worked_example
from tests.support import (
    CANCELED,
    DELIVERED,
    PENDING,
    Shop,
    assert_matches_definition,
    assert_same_rows,
    committed_versions,
    expected_mart_before,
    parametrize_queries,
    scanned_files,
    max_shuffled_rows,
    stopped_before_commit,
    collect_tuples,
    watching_writes,
    without_broadcasts,
    write_rows,
)


def test_publish_validates_schemas_before_writing(spark, tmp_path):
    data_dir = worked_example().write(tmp_path / "tables")
    write_rows(ORDERS, [], table_path(data_dir, REVIEWS))
    with pytest.raises(SourceSchemaError, match=REVIEWS):
        publish_mart_and_reports(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_publish_resumes_interrupted_run_and_replaces_completed_run(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["messy"]
    outputs = [
        "mart",
        "control_totals",
        *(f"csv/{report.name}" for report in PUBLISHED_REPORTS),
    ]
    with stopped_before_commit("csv/region_stats"):
        publish_mart_and_reports(spark, data_dir, tmp_path)

    for completed_runs in (1, 2):
        totals_df = publish_mart_and_reports(spark, data_dir, tmp_path)
        assert_matches_definition(totals_df, "mart_and_reports_run", data_dir)
        assert {len(committed_versions(tmp_path / output)) for output in outputs} == {
            completed_runs
        }


def test_publish_does_not_resume_with_different_input(spark, data_dirs, tmp_path):
    with stopped_before_commit("control_totals"):
        publish_mart_and_reports(spark, data_dirs["single"], tmp_path)
    totals_df = publish_mart_and_reports(spark, data_dirs["example"], tmp_path)
    assert_matches_definition(totals_df, "mart_and_reports_run", data_dirs["example"])


def test_publish_does_not_resume_after_input_is_overwritten(spark, tmp_path):
    data_dir = Shop().order("o1").write(tmp_path / "tables")
    with stopped_before_commit("control_totals"):
        publish_mart_and_reports(spark, data_dir, tmp_path / "out")
    worked_example().write(tmp_path / "tables")
    totals_df = publish_mart_and_reports(spark, data_dir, tmp_path / "out")
    assert_matches_definition(totals_df, "mart_and_reports_run", data_dir)


def test_catalog_table_points_to_latest_committed_mart(spark, data_dirs, tmp_path):
    mart_df = user_feature_mart(load_tables(spark, data_dirs["example"]))
    north_df = mart_df.where("region = 'North'")
    location = tmp_path / "analysts' mart"
    publish_mart_table(mart_df, location, "default.features")
    with stopped_before_commit(location.name):
        publish_mart_table(north_df, location, "default.features")
    assert spark.table("features").schema == MART_SCHEMA
    assert collect_tuples(spark.table("features")) == collect_tuples(mart_df)
    publish_mart_table(north_df, location, "default.features")
    assert collect_tuples(
        spark.newSession().sql("SELECT * FROM features")
    ) == collect_tuples(north_df)
    with pytest.raises(ValueError, match="was not published from"):
        publish_mart_table(mart_df, tmp_path / "elsewhere", "features")


def test_erasure_resumes_and_removes_all_inactive_customer_data(spark, tmp_path):
    shop = Shop().order(
        "gone-1", "gone", purchased="2022-12-31 23:59:59", scores=[5, 5]
    )
    shop.order("gone-2", "gone", "South", CANCELED, "2022-01-01", payments=[])
    shop.add(USERS, buyer_id="idle", user_id="gone").add(
        USERS, buyer_id="new", user_id="no order"
    )
    shop.order("a", "recent", purchased="2023-01-01").order(
        "b", None, purchased="2022-01-01"
    )
    shop.order("c", "open", status=None, purchased="2022-01-01").item("unknown").item(
        None
    )
    shop.order("d", "undated", purchased=None).order(
        "e", "undated", purchased="2022-01-01"
    )
    tables = shop.load(spark, tmp_path)
    cutoff = date(2023, 1, 1)
    out_dir = tmp_path / "out"
    mart_df = user_feature_mart(tables)

    with stopped_before_commit(ITEMS):
        erase_inactive_customers(tables, mart_df, out_dir, cutoff)
    audit = {
        row[0]: row[1:]
        for row in collect_tuples(
            erase_inactive_customers(tables, mart_df, out_dir, cutoff)
        )
    }
    assert audit == {
        USERS: (9, 3, 6, 1),
        ORDERS: (7, 2, 5, 1),
        ITEMS: (9, 2, 7, 1),
        PAYMENTS: (6, 1, 5, 1),
        REVIEWS: (2, 2, 0, 1),
        MART: (4, 1, 3, 1),
    }
    assert not any(
        "gone" in str(pq.read_table(file).to_pylist())
        for file in out_dir.rglob("*.parquet")
    )
    with pytest.raises(ValueError, match="another erasure"):
        erase_inactive_customers(tables, mart_df, out_dir, date(2024, 1, 1))

    retained_tables = Marketplace(lambda name: read_table(spark, out_dir / name))
    rerun_df = erase_inactive_customers(
        retained_tables, read_mart(spark, out_dir / MART), tmp_path / "again", cutoff
    )
    assert collect_tuples(rerun_df, "rows_erased") == [(0,)] * 6


def test_merge_handles_out_of_order_and_replayed_changes(spark, data_dirs, tmp_path):
    tables = load_tables(spark, data_dirs["messy"])
    StoredOrders(spark, tmp_path).create(tables.orders)
    for predicate in (
        "change_id >= 400",
        "change_id < 200",
        "change_id < 400",
        "change_id < 100",
    ):
        StoredOrders(spark, tmp_path).merge(tables.changes.where(predicate))
    merged_df = StoredOrders(spark, tmp_path).read()
    assert_matches_definition(merged_df, "order_changes_merge", data_dirs["messy"])


def test_interrupted_refresh_resumes_from_first_unapplied_day(
    spark, data_dirs, tmp_path
):
    tables = load_tables(spark, data_dirs["messy"])
    with stopped_before_commit("/mart", after=2):
        RefreshedMart(spark, tmp_path).refresh(tables)
    interrupted_mart = RefreshedMart(spark, tmp_path)
    assert interrupted_mart.applied_through == date(2025, 1, 1)
    first_day_df = tables.changes.where("date(changed_at) = '2025-01-01'")
    first_day_tables = tables.replacing(
        market_orders=apply_changes(tables.orders, first_day_df)
    )
    assert_same_rows(
        collect_tuples(interrupted_mart.read()),
        collect_tuples(user_feature_mart(first_day_tables)),
    )

    with stopped_before_commit("/ledger"):
        RefreshedMart(spark, tmp_path).refresh(tables)
    for _ in range(2):
        mart = RefreshedMart(spark, tmp_path)
        mart.refresh(tables)
    assert mart.applied_through == date(2025, 1, 3)
    assert len(committed_versions(tmp_path / "mart")) == 4
    refreshed_df = durations_as_seconds(mart.read())
    assert_matches_definition(
        refreshed_df, "mart_incremental_refresh", data_dirs["messy"]
    )


def test_refresh_updates_top_regions_and_applies_late_arriving_changes(spark, tmp_path):
    shop = worked_example()
    mart = RefreshedMart(spark, tmp_path / "out")

    # West replaces East in the top regions, and u1's only order in the South is reassigned to u3.
    shop.change(1, "2025-01-01 10:00", "o10", deleted=True)
    shop.change(2, "2025-01-01 11:00", "o14", PENDING, buyer="buyer-o12")
    shop.change(9, "2025-01-01 12:00", "o4", DELIVERED, buyer="buyer-o7")
    mart.refresh(shop.load(spark, tmp_path / "first"))
    assert collect_tuples(mart.read(), "user_id", "region", "total_orders") == [
        ("u1", "North", 3),
        ("u2", "North", 1),
        ("u3", "South", 2),
        ("u6", "West", 2),
    ]

    # East is a top region again. One change is stale; one arrives late for an already applied day.
    shop.change(5, "2025-01-02 10:00", "o10", PENDING)
    shop.change(3, "2025-01-02 11:00", "o4", deleted=True)
    shop.change(4, "2025-01-01 23:00", "o1", CANCELED)
    data_dir = shop.write(tmp_path / "second")
    mart.refresh(load_tables(spark, data_dir))
    assert {region for (region,) in collect_tuples(mart.read(), "region")} == {
        "North",
        "South",
        "East",
    }
    refreshed_df = durations_as_seconds(mart.read())
    assert_matches_definition(refreshed_df, "mart_incremental_refresh", data_dir)

    with pytest.raises(ValueError, match="other settings"):
        reconfigured_mart = RefreshedMart(
            spark, tmp_path / "out", MartConfig(top_regions=2)
        )
        reconfigured_mart.refresh(load_tables(spark, data_dir))


def test_refresh_includes_new_changes_for_already_applied_day(spark, tmp_path):
    shop = Shop().order("o1").order("o2", "bob").order("o3", "cyd")
    mart = RefreshedMart(spark, tmp_path / "out")
    mart.refresh(
        shop.change(2, "2025-01-02 10:00", "o1", CANCELED).load(
            spark, tmp_path / "first"
        )
    )
    shop.change(3, "2025-01-02 18:00", "o2", deleted=True).change(
        1, "2025-01-01", "o3", CANCELED
    )
    mart.refresh(shop.load(spark, tmp_path / "second"))
    assert mart.applied_through == date(2025, 1, 2)
    for df in (mart.read(), read_mart(spark, tmp_path / "out/mart")):
        assert collect_tuples(df, "user_id", "used_cancel") == [("ann", 1), ("cyd", 1)]


def test_small_refresh_prunes_most_bucket_files(spark, data_dirs, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "20000")
    tables = load_tables(session, data_dirs["sf0.01"])
    mart = RefreshedMart(session, tmp_path)
    mart.create(tables)
    bucket_files = {
        file.parts[-2:] for file in tmp_path.glob("*/*/_bucket=*/*.parquet")
    }

    matched_changes_df = tables.changes.join(tables.orders, "order_id", "left_semi")
    batch_df = matched_changes_df.orderBy("change_id").limit(2)
    files_read = set()
    with watching_writes(lambda df: files_read.update(scanned_files(df))):
        mart.refresh(tables.replacing(order_changes=batch_df))
    assert (
        0
        < len(bucket_files & {tuple(file.split("/")[-2:]) for file in files_read})
        <= len(bucket_files) / 8
    )
    updated_tables = tables.replacing(
        market_orders=apply_changes(tables.orders, batch_df)
    )
    assert_same_rows(
        collect_tuples(mart.read()), collect_tuples(user_feature_mart(updated_tables))
    )


def test_refresh_splits_long_backlog_into_multiple_plans(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(refresh, "_MAX_DAYS_PER_PLAN", 2)
    tables = load_tables(spark, data_dirs["messy"])
    mart = RefreshedMart(spark, tmp_path, ALL_REGIONS_CONFIG)
    mart.refresh(tables)
    assert len(committed_versions(tmp_path / "plans")) == 2
    updated_tables = tables.replacing(
        market_orders=apply_changes(tables.orders, tables.changes)
    )
    rebuilt_df = user_feature_mart(updated_tables, ALL_REGIONS_CONFIG)
    assert_same_rows(collect_tuples(mart.read()), collect_tuples(rebuilt_df))


@parametrize_queries("mart_snapshot_backfill", "sf0.001", "messy")
def test_each_snapshot_matches_mart_built_from_prior_orders(result):
    dates = [date(year, month, 1) for year in (2023, 2024) for month in (1, 4, 7, 10)]
    expected = []
    for day in [*dates, date(2025, 1, 1)]:
        mart_rows = expected_mart_before(day, result.data_dir).to_pylist()
        expected += [(day, *row.values()) for row in mart_rows]
    assert_same_rows([tuple(row.values()) for row in result.rows], expected)


def test_backfill_skips_committed_snapshots_and_supports_rebuild(
    spark, data_dirs, tmp_path
):
    tables = load_tables(spark, data_dirs["example"])
    dates = quarter_starts(date(2022, 4, 1), date(2023, 6, 30))
    snapshots = MartSnapshots(spark, tmp_path)

    def count_versions() -> list[int]:
        return [len(committed_versions(tmp_path / day.isoformat())) for day in dates]

    with stopped_before_commit("2023-01-01"):
        snapshots.backfill(tables, dates)
    assert count_versions() == [1, 1, 1, 0, 1]
    snapshots.backfill(tables, dates)
    assert count_versions() == [1, 1, 1, 1, 1]
    snapshots.rebuild(tables, dates[-1:])
    assert count_versions() == [1, 1, 1, 1, 2]
    row_counts = dict(
        collect_tuples(snapshots.read(*dates).groupBy("snapshot_date").count())
    )
    assert row_counts == {date(2023, 1, 1): 1, date(2023, 4, 1): 4}

    all_region_snapshots = MartSnapshots(spark, tmp_path, ALL_REGIONS_CONFIG)
    all_region_snapshots.backfill(tables, dates[-1:])
    assert count_versions() == [1, 1, 1, 1, 3]
    assert (
        all_region_snapshots.read(dates[-1]).where("avg_order_rating IS NULL").count()
        == 2
    )


def test_erasure_does_not_shuffle_retained_rows(spark, tmp_path):
    shop = Shop()
    for i in range(50):
        shop.order(f"o{i}", f"u{i}", purchased="2022-01-01" if i < 5 else "2023-06-01")
    tables = shop.load(without_broadcasts(spark), tmp_path)
    shuffled_row_counts = []

    def record_shuffled_rows(df):
        if "price" in df.columns:
            shuffled_row_counts.append(max_shuffled_rows(df, "price"))

    with watching_writes(record_shuffled_rows):
        erase_inactive_customers(
            tables, user_feature_mart(tables), tmp_path / "out", date(2023, 1, 1)
        )
    assert shuffled_row_counts == [5]
    assert read_table(spark, tmp_path / "out" / ITEMS).count() == 45
