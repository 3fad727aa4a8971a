"""Schema definitions for the marketplace tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDERS = "market_orders"
USERS = "market_users"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
CHANGES = "order_changes"
OFFERS = "offers"

SOURCE_TABLES = (ORDERS, USERS, ITEMS, PAYMENTS, REVIEWS)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def duration_columns(schema: StructType) -> list[str]:
    """Return the names of the day-time interval columns."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, DayTimeIntervalType)
    ]


_ORDER_FIELDS = {
    "order_id": StringType(),
    "buyer_id": StringType(),
    "order_status": StringType(),
    "order_purchase_ts": TimestampNTZType(),
    "order_approved_at": TimestampNTZType(),
    "order_delivered_carrier_ts": TimestampNTZType(),
    "order_delivered_ts": TimestampNTZType(),
    "order_estimated_delivery_dt": DateType(),
}
ORDER_COLUMNS = tuple(_ORDER_FIELDS)

SCHEMAS = {
    ORDERS: schema_of(**_ORDER_FIELDS),
    USERS: schema_of(
        buyer_id=StringType(),
        user_id=StringType(),
        region=StringType(),
        zip_code_prefix=StringType(),
    ),
    ITEMS: schema_of(
        order_id=StringType(),
        order_item_id=IntegerType(),
        product_id=StringType(),
        seller_id=StringType(),
        shipping_limit_date=DateType(),
        price=DecimalType(18, 2),
        delivery_cost=DecimalType(18, 2),
    ),
    PAYMENTS: schema_of(
        order_id=StringType(),
        payment_sequential=IntegerType(),
        payment_type=StringType(),
        payment_installments=IntegerType(),
    ),
    REVIEWS: schema_of(
        review_id=StringType(),
        order_id=StringType(),
        review_score=IntegerType(),
        review_creation_date=DateType(),
        review_answer_timestamp=TimestampNTZType(),
    ),
    CHANGES: schema_of(
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        is_deleted=BooleanType(),
        **_ORDER_FIELDS,
    ),
    OFFERS: schema_of(
        assignment_id=LongType(),
        user_id=StringType(),
        offer=StringType(),
        arm=StringType(),
        assigned_at=TimestampNTZType(),
    ),
}
