"""Test helpers for building small marketplace datasets and comparing results."""

import math
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count, product
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart import Marketplace, load_tables
from ordermart.definitions import load_sql_definition, prepend_dependency_ctes
from ordermart.sources.files import Folder
from ordermart.sources.schemas import (
    CHANGES,
    ITEMS,
    OFFERS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SCHEMAS,
    USERS,
)
from ordermart.sources.tables import table_path

DELIVERED = "Доставлено"
CANCELED = "Отменено"
PENDING = "В процессе"
CARD = "банковская карта"
PROMO = "промокод"
TRANSFER = "денежный перевод"
INSTALLMENTS = "рассрочка"

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas"
)

# Scale down the AQE thresholds so that a few megabytes are planned like terabytes.
SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def to_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def day(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


class Shop:
    """Test data builder that accumulates rows for the marketplace source tables."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table: str, **values) -> "Shop":
        self.rows[table].append(values)
        return self

    def order(
        self,
        order_id,
        user_id="ann",
        region="North",
        status=DELIVERED,
        purchased="2023-06-01 12:00:00",
        payments=((1, CARD, 1),),
        items=((100, 0),),
        scores=(),
        products=None,
        **extra_columns,
    ) -> "Shop":
        """Add an order with its own buyer, payments (sequence, type, installments), items and reviews."""
        buyer_id = f"buyer-{order_id}"
        self.add(USERS, buyer_id=buyer_id, user_id=user_id, region=region)
        self.add(
            ORDERS,
            order_id=order_id,
            buyer_id=buyer_id,
            order_status=status,
            order_purchase_ts=to_datetime(purchased),
            **extra_columns,
        )
        for payment in payments:
            self.payment(order_id, *payment)
        if products is None:
            for price, delivery_cost in items:
                self.item(order_id, price=price, delivery_cost=delivery_cost)
        for product_id in products or ():
            self.item(order_id, product_id)
        for score in scores:
            self.add(REVIEWS, order_id=order_id, review_score=score)
        return self

    def payment(
        self, order_id, sequence_number, payment_type, installments=1
    ) -> "Shop":
        return self.add(
            PAYMENTS,
            order_id=order_id,
            payment_sequential=sequence_number,
            payment_type=payment_type,
            payment_installments=installments,
        )

    def item(
        self, order_id, product_id=None, price=10, delivery_cost=0, seller=None
    ) -> "Shop":
        return self.add(
            ITEMS,
            order_id=order_id,
            product_id=product_id,
            seller_id=seller,
            price=money(price),
            delivery_cost=money(delivery_cost),
        )

    def change(
        self, change_id, changed_at, order_id, status=None, buyer=None, deleted=False
    ):
        """Add a CDC record that upserts the order with a 2023-06-01 purchase date, or deletes it."""
        row = {"order_id": order_id}
        if not deleted:
            row["buyer_id"] = buyer or f"buyer-{order_id}"
            row["order_status"] = status
            row["order_purchase_ts"] = to_datetime("2023-06-01 12:00:00")
        return self.add(
            CHANGES,
            change_id=change_id,
            changed_at=to_datetime(changed_at),
            is_deleted=deleted,
            **row,
        )

    def assign(self, user_id, offer, arm, assigned_at) -> "Shop":
        row = {
            "user_id": user_id,
            "offer": offer,
            "arm": arm,
            "assigned_at": to_datetime(assigned_at),
        }
        return self.add(OFFERS, assignment_id=len(self.rows[OFFERS]), **row)

    def write(self, data_dir: Path) -> str:
        data_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            write_rows(name, rows, table_path(data_dir, name))
        return str(data_dir)

    def load(self, spark: SparkSession, base_dir: Path) -> Marketplace:
        return load_tables(spark, self.write(base_dir / "tables"))


def write_rows(table: str, rows: list[dict], path) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql_definition(name), data_dir).to_pylist()


def expected_mart_before(cutoff: date, data_dir: str) -> pa.Table:
    """Run the mart's SQL definition on orders purchased before ``cutoff``."""
    orders_sql = f"FROM market_orders WHERE order_purchase_ts < DATE '{cutoff}'"
    mart_sql = load_sql_definition("customer_feature_mart")
    return run_sql(f"WITH market_orders AS ({orders_sql}) FROM ({mart_sql})", data_dir)


def select(statement: str, data_dir: str, uses: str = "placed_orders") -> list[tuple]:
    """Run SQL against the source tables, with the definitions in ``uses`` available as CTEs."""
    table = run_sql(
        prepend_dependency_ctes(f"-- uses: {uses}\n{statement}\n"), data_dir
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(load_sql_definition(name), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    actual_columns = [(field.name, field.type) for field in actual.schema]
    expected_columns = [(field.name, field.type) for field in expected.schema]
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert_same_rows(
        [tuple(row.values()) for row in actual.to_pylist()],
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once the DataFrame has executed."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and return the row count of its largest shuffle containing ``column``."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    max_rows, stack = 0, [execution.executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames():
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
    return max_rows


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with auto-broadcast disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def watching_writes(watch: Callable[[DataFrame], None]):
    """Call ``watch`` on every DataFrame before it is written to scratch space or an output."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        watch(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", patched_init):
        yield


def scanned_files(df: DataFrame) -> set[str]:
    """Return the files actually scanned; unlike ``inputFiles``, this excludes pruned partitions."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    return {
        file.urlEncodedPath()
        for leaf in seq_to_list(df._jdf.queryExecution().sparkPlan().collectLeaves())
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
        for partition in seq_to_list(leaf.inputRDD().filePartitions())
        for file in partition.files()
    }


def parametrize_queries(names: str | Iterable[str], *datasets: str):
    """Parametrize the ``result`` fixture over every combination of query name and dataset."""
    cases = product([names] if isinstance(names, str) else names, datasets)
    return pytest.mark.parametrize("result", list(cases), indirect=True, ids="-".join)


def exact_pagerank(edges: list[tuple]) -> dict:
    """Compute PageRank for undirected (a, b, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(output: str, after: int = 0):
    """Inject and expect a crash after an output version is written but before it is committed.

    ``output`` is matched as a path suffix. Its first ``after`` commits succeed.
    """
    original_write_text = Folder.write_text
    commit_counter = count()

    def commit_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(output) and next(commit_counter) >= after:
            raise SimulatedCrash("stopped on purpose")
        original_write_text(folder, name, text)

    with patch.object(Folder, "write_text", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def committed_versions(location: Path) -> list[str]:
    return sorted(marker.parent.name for marker in location.glob("v*/_COMMIT"))


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        repr(round(value, 6) if isinstance(value, float) else value) for value in row
    ]
