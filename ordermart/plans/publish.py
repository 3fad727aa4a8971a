"""End-to-end batch job that builds the mart and five CSV exports from the source tables."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import for_each_concurrently
from ordermart.config import DEFAULT_MART_CONFIG, MartConfig, ReportSettings
from ordermart.functions.numbers import sum_money
from ordermart.functions.times import seconds
from ordermart.mart.customers import user_feature_mart
from ordermart.mart.reports import FULL_MART, Report, build_standard_reports
from ordermart.mart.storage import read_mart, write_mart
from ordermart.operators.frames import stack
from ordermart.sources.csv_files import read_result_csv
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import Version, VersionedOutput, store_table


def publish_mart_and_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    config: MartConfig = DEFAULT_MART_CONFIG,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Write the mart, export it and the four reports, and return control totals for the exports.

    Writes ``mart``, ``csv/NAME`` for each export, and ``control_totals`` under ``output_dir``. Each
    output records its source mart version, and the control totals are written last. An interrupted
    run can therefore be detected and resumed by writing only the missing outputs. Everything is
    rebuilt if the previous run completed or the input files or settings changed.
    """
    tables = load_tables(spark, data_dir)
    tables.verify()

    def is_built_from(mart_version: Version, output: str) -> bool:
        version = VersionedOutput(spark, f"{output_dir}/{output}").current()
        return (
            version is not None
            and version.properties.get("made_from") == mart_version.name
        )

    request = {"input": tables.fingerprint(), **asdict(config), **asdict(settings)}
    mart_output = VersionedOutput(spark, f"{output_dir}/mart")
    last_version = mart_output.current()
    should_resume = (
        last_version is not None
        and last_version.properties.get("request") == request
        and not is_built_from(last_version, "control_totals")
    )
    if not should_resume:
        write_mart(
            user_feature_mart(tables, config), mart_output.folder.path, request=request
        )
    version = mart_output.require_current()
    mart = read_mart(spark, mart_output.folder.path)

    def publish_report(report: Report) -> DataFrame:
        output = f"csv/{report.name}"
        if not is_built_from(version, output):
            report.export(mart, f"{output_dir}/{output}", made_from=version.name)
        exported_df = read_result_csv(spark, f"{output_dir}/{output}", report.schema)
        return _control_totals(report, exported_df)

    reports = [FULL_MART, *build_standard_reports(settings).values()]
    totals = stack(for_each_concurrently(publish_report, reports))
    return store_table(totals, f"{output_dir}/control_totals", made_from=version.name)


def regional_control_totals(mart: DataFrame) -> DataFrame:
    """Compute per-region control totals for reconciling two copies of a mart."""
    return mart.groupBy("region").agg(
        F.count("*").alias("mart_rows"),
        F.count("user_id").alias("total_users"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("num_canceled_orders").alias("num_canceled_orders"),
        sum_money("total_order_costs").alias("total_order_costs"),
        seconds(F.max("lifetime")).alias("max_lifetime_seconds"),
    )


def _control_totals(report: Report, df: DataFrame) -> DataFrame:
    def sum_or_zero(column: str) -> Column:
        return F.zeroifnull(F.sum(column))

    total_users = (
        sum_or_zero("total_users")
        if "total_users" in df.columns
        else F.count("user_id")
    )
    total_orders = (
        sum_or_zero("total_orders") if "total_orders" in df.columns else F.lit(None)
    )
    return df.agg(
        F.lit(report.name).alias("output"),
        F.count("*").alias("row_count"),
        total_users.alias("total_users"),
        total_orders.cast("long").alias("total_orders"),
        sum_or_zero(report.cost_column).cast("double").alias("cost_checksum"),
    )
