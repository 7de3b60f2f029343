"""Column definitions of the order stream and the tables built from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields an order event carries on the wire, in the order the
# producer writes them. Prices arrive as JSON numbers and are rounded to
# decimal(10,2) after parsing; event_ts arrives as ISO-8601 text.
EVENT_FIELDS = [
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "amount",
    "status",
    "city",
    "payment_method",
    "event_ts",
]

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("event_ts", T.StringType()),
    ]
)

MONEY = T.DecimalType(10, 2)

# The landed raw table: the twelve typed event fields, the high-value flag and
# the micro-batch time. Every column is nullable.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("is_high_value", T.BooleanType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Broker records of the order topic, as Spark's Kafka source yields them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Order statuses the staging model accepts, in lifecycle order.
ORDER_STATUSES = ["placed", "confirmed", "shipped", "delivered", "cancelled"]

# Character limits of the raw table's text columns (VARCHAR lengths).
COLUMN_LIMITS = {
    "order_id": 36,
    "user_id": 36,
    "product_id": 20,
    "product_name": 100,
    "category": 50,
    "status": 20,
    "city": 50,
    "payment_method": 30,
}

# Order amount above which an order is flagged high-value (strictly greater).
HIGH_VALUE_THRESHOLD = 5000

# Cleaned payment methods and the payment type each maps to; anything else,
# null included, is "other".
PAYMENT_TYPES = {
    "upi": "digital",
    "net banking": "digital",
    "credit card": "card",
    "debit card": "card",
    "cod": "cash_on_delivery",
}

# Upper bounds of the value buckets: below 500 low, below 2000 mid, below 6000
# high, otherwise premium.
VALUE_BUCKETS = [(500, "low"), (2000, "mid"), (6000, "high")]
TOP_VALUE_BUCKET = "premium"
