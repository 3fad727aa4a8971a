"""End-to-end CLI tests, from argument parsing to written output."""

import csv
from datetime import date

import pytest

from ordermart.catalog import get_all_queries
from ordermart.cli import main
from ordermart.mart.storage import read_mart
from ordermart.plans.refresh import RefreshedMart
from ordermart.plans.snapshots import MartSnapshots
from ordermart.quality.quarantine import read_validated_orders
from ordermart.sources.schemas import ORDER_COLUMNS, ORDERS
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import read_table
from ordermart.streaming.regions import DailyOrdersJob
from tests.marketplaces import worked_example
from tests.support import collect_tuples, watching_writes, write_rows


@pytest.fixture
def command(spark, data_dirs, tmp_path):
    """Return a function that runs a CLI command on the example dataset, writing to tmp_path."""
    return lambda *args: main(
        [*args, "--data", data_dirs["example"], "--output", str(tmp_path)]
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if len(line) == 2} == set(get_all_queries())


def test_run_rejects_unknown_query(command):
    with pytest.raises(SystemExit):
        command("run", "no_such_query")


def test_missing_source_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--data", str(tmp_path), "--output", str(tmp_path)])
    assert "error: table market_orders cannot be read" in capsys.readouterr().err


def test_run_writes_parquet_or_csv(spark, command, tmp_path):
    command("run", "top_regions")
    assert collect_tuples(read_table(spark, tmp_path)) == [
        ("East", 3),
        ("North", 5),
        ("South", 3),
    ]
    command("run", "top_regions", "--csv")
    (file,) = tmp_path.glob("v*/*.csv")
    assert file.read_text().split() == ["region,cnt", "North,5", "East,3", "South,3"]


def test_unused_lists_all_but_the_current_version(command, tmp_path, capsys):
    for _ in range(2):
        command("run", "payment_rows")
    main(["unused", str(tmp_path)])
    assert capsys.readouterr().out.split() == [str(min(tmp_path.iterdir()))]


def test_publish_applies_mart_options(spark, command, tmp_path):
    command("publish", "--all-regions", "--keep-unrated")
    mart = read_mart(spark, tmp_path / "mart")
    assert (mart.count(), mart.where("avg_order_rating IS NULL").count()) == (6, 2)


def test_reports_run_on_stored_mart_without_source_tables(spark, command, tmp_path):
    def read_exported_column(export_dir: str, column: str) -> list[str]:
        (file,) = max((tmp_path / export_dir).iterdir()).glob("*.csv")
        return [row[column] for row in csv.DictReader(file.read_text().splitlines())]

    command("publish", "--year", "2022")
    assert read_exported_column("csv/monthly_cohorts", "month") == ["12"]

    mart_path = str(tmp_path / "mart")
    input_files = set()
    with watching_writes(lambda df: input_files.update(df.inputFiles())):
        main(
            [
                "register",
                "--mart",
                mart_path,
                "--table",
                "named",
                "--output",
                str(tmp_path / "named"),
            ]
        )
        for source_args in (["--mart", mart_path], ["--table", "named"]):
            report_args = [
                "--min-orders",
                "1",
                "--k",
                "2",
                "--output",
                str(tmp_path / "top"),
            ]
            main(["report", "top_customers", *source_args, *report_args])
            assert read_exported_column("top", "avg_order_cost") == ["250.00", "100.01"]
    assert input_files and all(str(tmp_path) in file for file in input_files)


@pytest.mark.parametrize(
    "option, name, reason",
    [
        ("--mart", "missing", "no mart has"),
        ("--mart", "ids", "lacks user_id"),
        ("--table", "x", "no table"),
    ],
)
def test_report_on_missing_or_invalid_mart_writes_nothing(
    spark, tmp_path, capsys, option, name, reason
):
    spark.range(1).write.parquet(str(tmp_path / "ids"))
    source = name if option == "--table" else str(tmp_path / name)
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "region_stats",
                option,
                source,
                "--output",
                str(tmp_path / "out"),
            ]
        )
    assert reason in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_repair_regions_output_matches_source_users_table(
    spark, command, data_dirs, tmp_path
):
    command("repair-regions")
    assert collect_tuples(read_table(spark, tmp_path)) == collect_tuples(
        load_tables(spark, data_dirs["example"]).users
    )


def test_refresh_writes_initial_mart(spark, command, tmp_path):
    command("refresh", "--top-regions", "1")
    assert collect_tuples(RefreshedMart(spark, tmp_path).read(), "user_id") == [
        ("u1",),
        ("u2",),
    ]


def test_backfill_writes_quarterly_snapshots_in_date_range(spark, command, tmp_path):
    command("backfill", "--first", "2023-01-02", "--last", "2023-06-30")
    assert [snapshot_dir.name for snapshot_dir in tmp_path.iterdir()] == ["2023-04-01"]
    assert MartSnapshots(spark, tmp_path).read(date(2023, 4, 1)).count() == 4


def test_quarantine_is_idempotent_and_preserves_all_orders(
    spark, command, data_dirs, tmp_path
):
    command("quarantine")
    command("quarantine")
    valid_df, quarantined_df = read_validated_orders(spark, tmp_path)
    reasons = dict(collect_tuples(quarantined_df, "order_id", "reasons"))
    assert reasons == {"o4": "bad_amount", "o9": "bad_amount"}
    all_orders_df = valid_df.union(quarantined_df.select(*ORDER_COLUMNS))
    assert collect_tuples(all_orders_df) == collect_tuples(
        load_tables(spark, data_dirs["example"]).orders
    )


def test_stream_reads_landing_directory(spark, command, data_dirs, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / ORDERS).mkdir(parents=True)
    write_rows(
        ORDERS, worked_example().rows[ORDERS], landing_dir / ORDERS / "first.parquet"
    )
    command("stream", "daily-orders", "--landing", str(landing_dir))
    job = DailyOrdersJob(spark, tmp_path, load_tables(spark, data_dirs["example"]))
    assert job.read().count() == 13
