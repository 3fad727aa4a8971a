"""Tests for CSV export and import: byte-level format, round trips and malformed files."""

import csv
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermart import load_tables, user_feature_mart
from ordermart.functions.times import interval_to_text, text_to_interval
from ordermart.mart.storage import MART_SCHEMA, durations_as_seconds, import_mart_csv
from ordermart.operators.frames import create_small_df
from ordermart.sources import csv_files
from ordermart.sources.csv_files import (
    CsvImportError,
    import_csv,
    read_result_csv,
    write_result_csv,
)
from tests.support import (
    assert_matches_definition,
    to_datetime,
    run_sql_definition,
    money,
    parametrize_queries,
    collect_tuples,
)

COLUMNS = (
    "name string, seen timestamp_ntz, span interval day to second, cost decimal(18,2)"
)
HEADER = "name,seen,span,cost\r\n"

DURATIONS = {
    "00:00:00": timedelta(0),
    "00:00:00.000001": timedelta(microseconds=1),
    "00:10:00": timedelta(minutes=10),
    "23:59:50": timedelta(seconds=86_390),
    "1 day": timedelta(days=1),
    "1 day 00:00:01": timedelta(days=1, seconds=1),
    "2 days": timedelta(days=2),
    "3 days 01:02:03.25": timedelta(days=3, hours=1, minutes=2, seconds=3.25),
    "1000 days 00:00:00.1": timedelta(days=1000, milliseconds=100),
    None: None,
}


def test_formats_and_parses_durations(spark):
    df = create_small_df(
        spark, list(DURATIONS.items()), "text string, span interval day to second"
    )
    converted_df = df.select(
        interval_to_text(F.col("span")).alias("text"),
        text_to_interval(F.col("text")).alias("span"),
    )
    assert dict(collect_tuples(converted_df)) == DURATIONS


def test_generated_durations_round_trip_through_text(spark):
    component_sql = "pmod(hash(id, {0}), {0}) * pmod(hash({0}, id), 2)".format
    durations_df = spark.range(20_000).selectExpr(
        f"make_dt_interval({component_sql(4000)}, {component_sql(24)}, {component_sql(60)}, {component_sql(60_000_000)} / 1e6) AS span"
    )
    unchanged_df = durations_df.where(
        text_to_interval(interval_to_text(F.col("span"))) == F.col("span")
    )
    assert unchanged_df.count() == 20_000


def test_export_writes_expected_bytes(spark, tmp_path):
    rows = [
        (
            'Край "Юг", дальний',
            to_datetime("2023-03-12 02:30:00.999999"),
            timedelta(days=2),
            money(5),
        ),
        ("", None, None, None),
        (None, to_datetime("2023-01-01 00:00:00"), timedelta(0), money(-0.5)),
        (" padded ", None, None, money(1234567.8)),
    ]
    export_dir = write_result_csv(
        create_small_df(spark, rows, COLUMNS).coalesce(1), tmp_path
    )
    (file,) = Path(export_dir).glob("*.csv")
    assert file.read_bytes().decode("utf-8") == (
        f"{HEADER}"
        '"Край ""Юг"", дальний",2023-03-12 02:30:00.999,2 days,5.00\r\n'
        '"",,,\r\n'
        ",2023-01-01 00:00:00.000,00:00:00,-0.50\r\n"
        " padded ,,,1234567.80\r\n"
    )


def test_edge_case_strings_round_trip(spark, tmp_path):
    texts = [None, "", " ", "007", "null", "#", '"', '""', "\\", 'a\\"b', "a,b", "\t"]
    texts += ["a\nb", "a\r\nb", "a\rb", "е\u0308", "нет\u00a0", "\ufeffx", "я" * 50_000]
    df = create_small_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    write_result_csv(df, tmp_path)
    assert collect_tuples(
        read_result_csv(spark, tmp_path, df.schema)
    ) == collect_tuples(df)


LINE_BREAKS = [["a\nb", "\n"], ["a\r\nb", "\r\n"], ["a\rb", "\r"], ["\n\r", "\r\r\n"]]


def test_export_preserves_embedded_line_breaks_for_stdlib_reader(spark, tmp_path):
    df = create_small_df(spark, LINE_BREAKS, "first string, last string")
    (file,) = Path(write_result_csv(df.coalesce(1), tmp_path)).glob("part-*")
    with file.open(encoding="utf-8", newline="") as handle:
        assert list(csv.reader(handle)) == [df.columns, *LINE_BREAKS]


@pytest.mark.parametrize("record_end", ["\r\n", "\n"])
def test_import_preserves_embedded_line_breaks_from_stdlib_writer(
    spark, tmp_path, record_end
):
    df = create_small_df(spark, LINE_BREAKS, "first string, last string")
    source = tmp_path / "from elsewhere.csv"
    with source.open("w", encoding="utf-8", newline="") as handle:
        csv.writer(handle, lineterminator=record_end).writerows(
            [df.columns, *LINE_BREAKS]
        )
    assert collect_tuples(
        import_csv(spark, source, df.schema, tmp_path / "table")
    ) == collect_tuples(df)


@pytest.mark.parametrize("ends", [("\r\n", "\n"), ("\n", "\r\n")])
def test_import_rejects_mixed_line_endings_across_files(spark, tmp_path, ends):
    (tmp_path / "files").mkdir()
    for index, line_end in enumerate(ends):
        (tmp_path / "files" / f"{index}.csv").write_bytes(
            f"first,last{line_end}a,b{line_end}".encode()
        )
    schema = create_small_df(spark, [], "first string, last string").schema
    with pytest.raises(CsvImportError, match="header"):
        import_csv(spark, tmp_path / "files", schema, tmp_path / "table")


def test_every_file_has_header_when_task_writes_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_RECORDS_PER_FILE", 2)
    files = sorted(
        Path(write_result_csv(spark.range(0, 6, 1, 2), tmp_path)).glob("part-*")
    )
    contents = [" ".join(file.read_text().split()) for file in files]
    assert contents == ["id 0 1", "id 2", "id 3 4", "id 5"]


def test_rerun_with_empty_result_replaces_previous_export(spark, tmp_path):
    df = spark.range(5)
    write_result_csv(df, tmp_path)
    export_dir = write_result_csv(df.where("id < 0"), tmp_path)
    assert read_result_csv(spark, tmp_path, df.schema).count() == 0
    assert [file.read_bytes() for file in Path(export_dir).glob("*.csv")] == [b"id\r\n"]


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_quoted_and_unquoted_values_parse_identically(spark, tmp_path, line_end):
    lines = [
        '"name","seen","span","cost"',
        '"007","2023-05-10 14:04:15.000","1 day 00:00:01","3.50"',
        "007,2023-05-10 14:04:15.000,1 day 00:00:01,3.50",
    ]
    source = tmp_path / "foreign.csv"
    source.write_bytes(line_end.join(lines).encode())
    imported_df = import_csv(
        spark, source, create_small_df(spark, [], COLUMNS).schema, tmp_path / "table"
    )
    expected_row = (
        "007",
        to_datetime("2023-05-10 14:04:15"),
        timedelta(days=1, seconds=1),
        money(3.5),
    )
    assert collect_tuples(imported_df) == [expected_row, expected_row]


# Synthetic, intentionally malformed CSV files.
@pytest.mark.parametrize(
    "content, reason",
    [
        ("name,span,seen,cost\r\na,,,\r\n", "header"),
        ("name,seen,span\r\na,,\r\n", "header"),
        (HEADER + "a,,\r\n", "MALFORMED"),
        (HEADER + "a,,,1.00,extra\r\n", "MALFORMED"),
        (HEADER + "a,,,much\r\n", "MALFORMED"),
        (HEADER + "a,yesterday,,1.00\r\n", "MALFORMED"),
        (HEADER + "a,,3 weeks,1.00\r\n", "Malformed duration '3 weeks'"),
        (HEADER + "a,,00:61:00,1.00\r\n", "Malformed duration"),
        (HEADER + 'a,,"",1.00\r\n', "Malformed duration"),
        (HEADER + '"a"b",,,1.00\r\n', "quote"),
    ],
)
def test_import_rejects_malformed_file_without_committing(
    spark, tmp_path, content, reason
):
    source = tmp_path / "input.csv"
    source.write_bytes(content.encode())
    with pytest.raises(CsvImportError, match=reason):
        import_csv(
            spark,
            source,
            create_small_df(spark, [], COLUMNS).schema,
            tmp_path / "table",
        )
    assert not list(tmp_path.glob("table/*/_COMMIT"))


def test_mart_round_trips_through_csv(spark, data_dirs, tmp_path):
    mart = user_feature_mart(load_tables(spark, data_dirs["messy"]))
    export_dir = write_result_csv(mart.repartition(3), tmp_path / "csv")
    files = list(Path(export_dir).glob("*.csv"))
    assert len(files) == 3
    for file in files:
        with file.open(encoding="utf-8", newline="") as handle:
            assert next(csv.reader(handle)) == MART_SCHEMA.names
    imported_df = import_mart_csv(spark, tmp_path / "csv", tmp_path / "mart")
    assert_matches_definition(
        durations_as_seconds(imported_df), "exported_mart", data_dirs["messy"]
    )


def expected_duration_text(seconds: float) -> str:
    duration = timedelta(seconds=seconds)
    time_text = (
        (to_datetime("2000-01-01") + duration)
        .strftime("%H:%M:%S.%f")
        .rstrip("0")
        .rstrip(".")
    )
    if duration.days == 0:
        return time_text
    days_text = "1 day" if duration.days == 1 else f"{duration.days} days"
    return days_text if time_text == "00:00:00" else f"{days_text} {time_text}"


@parametrize_queries("mart_csv_export", "sf0.01", "messy")
def test_exported_mart_fields_match_sql_definition(result):
    exported_by_key = {(row["user_id"], row["region"]): row for row in result.rows}
    expected_rows = run_sql_definition("customer_feature_mart", result.data_dir)
    assert len(result.rows) == len(expected_rows)
    for row in expected_rows:
        exported_row = exported_by_key[row["user_id"], row["region"]]
        for column, value in row.items():
            text = exported_row[column.removesuffix("_seconds")]
            if value is None:
                assert text is None
            elif column == "lifetime_seconds":
                assert text == expected_duration_text(value)
            elif column.endswith("_ts"):
                assert text == value.isoformat(" ", "milliseconds")
            elif isinstance(value, float):
                assert float(text) == pytest.approx(value, rel=1e-12)
            else:
                assert text == str(value)
