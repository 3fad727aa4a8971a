"""Streaming jobs that maintain order-level tables from the payment and review streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermart.functions.numbers import flag
from ordermart.functions.orders import is_delivered, repaired_score, score_is_inflated
from ordermart.functions.times import date_of
from ordermart.mart.orders import group_by_order, payment_rows, payment_aggregates
from ordermart.operators.frames import stack
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.schemas import PAYMENTS, REVIEWS, SCHEMAS
from ordermart.sources.scratch import cached
from ordermart.streaming.jobs import MergingJob, StatefulJob, StreamJob

_HAS_REQUIRED_IDS = "review_id IS NOT NULL AND order_id IS NOT NULL"


class PaymentProfileJob(StreamJob):
    """Maintains each order's payment profile, handling out-of-order and duplicate payments.

    Streaming deduplication has no map-side aggregation, so a retry storm for one payment would
    shuffle every duplicate to a single task. Inside the micro-batch it is a regular aggregation.
    """

    keys = ("order_id",)

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._payments = KeyedTable(
            spark, f"{location}/payments", SCHEMAS[PAYMENTS].names
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            payment_rows(batch).where("order_id IS NOT NULL").distinct()
        ) as batch_payments:
            self._payments.upsert(batch_payments, batch_id)
            payments = self._payments.read(
                matching=batch_payments.select("order_id").distinct()
            )
            profiles = group_by_order(payments).agg(
                *payment_aggregates(), F.count("*").alias("payments")
            )
            self.table.upsert(profiles, batch_id)


class CleanReviewsJob(StatefulJob):
    """Deduplicates reviews to the latest version per review and order, and repairs their scores.

    Rows missing either ID cannot be deduplicated and are quarantined instead.
    """

    keys = ("review_id", "order_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        version = F.struct(
            "review_creation_date", "review_answer_timestamp", "review_score"
        )
        reviews = stream.where(_HAS_REQUIRED_IDS).groupBy(*self.keys)
        latest = reviews.agg(F.max(version).alias("latest"))
        return latest.select(*self.keys, "latest.*").select(
            *self.keys,
            repaired_score().alias("review_score"),
            (flag(score_is_inflated()) == 1).alias("was_repaired"),
            "review_creation_date",
            "review_answer_timestamp",
        )

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = stream.where(f"NOT ({_HAS_REQUIRED_IDS})").writeStream.format(
            "parquet"
        )
        return {
            **super().sinks(stream),
            "quarantine": writer.option("path", self._quarantine),
        }

    def read_quarantine(self) -> DataFrame:
        """Read the raw rows quarantined for a missing review or order ID."""
        return self.spark.read.schema(SCHEMAS[REVIEWS]).parquet(self._quarantine)

    @property
    def _quarantine(self) -> str:
        return f"{self.location}/quarantine"


def union_deliveries_and_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Union deliveries and reviews into a single event stream for :class:`ReviewMatchJob`."""
    delivery_events = orders.where(is_delivered()).select(
        "order_id", date_of("order_delivered_ts").alias("delivered_date")
    )
    review_events = reviews.select(
        "order_id", F.col("review_creation_date").alias("day")
    )
    return stack([delivery_events.dropna(), review_events.dropna()])


class ReviewMatchJob(MergingJob):
    """Matches each delivery to reviews written up to ``within_days`` later, in any arrival order.

    A stream-stream outer join emits an unreviewed delivery only after the watermark passes, and
    drops late reviews. This job emits the delivery immediately and updates it later. Its state
    holds one review count per order and calendar day rather than individual reviews.
    """

    keys = ("order_id",)

    def __init__(self, spark: SparkSession, location: str, within_days: int = 30):
        super().__init__(spark, location)
        self._within_days = int(within_days)

    def totals_of(self, batch: DataFrame) -> DataFrame:
        return self._gather(batch.withColumn("reviews", F.lit(1)))

    def merge(self, totals: DataFrame) -> DataFrame:
        return self._gather(totals.selectExpr("*", "inline_outer(review_days)"))

    def finish(self, totals: DataFrame) -> DataFrame:
        in_window = (
            f"date_diff(entry.day, delivered_date) BETWEEN 0 AND {self._within_days}"
        )
        return (
            totals.where("delivered_date IS NOT NULL")
            .withColumn("matches", F.expr(f"filter(review_days, entry -> {in_window})"))
            .selectExpr(
                "order_id",
                "delivered_date",
                "aggregate(matches, 0L, (total, entry) -> total + entry.reviews) AS reviews",
                "date_diff(array_min(matches.day), delivered_date) AS days_to_first_review",
            )
        )

    @staticmethod
    def _gather(events: DataFrame) -> DataFrame:
        delivered_date = F.max("delivered_date").alias("delivered_date")
        review_day = F.when(F.col("day").isNotNull(), F.struct("day", "reviews"))
        return (
            events.groupBy("order_id", "day")
            .agg(delivered_date, F.sum("reviews").alias("reviews"))
            .groupBy("order_id")
            .agg(delivered_date, F.collect_list(review_day).alias("review_days"))
        )
