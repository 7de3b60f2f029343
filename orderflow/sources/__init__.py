"""Readers and writers for the order topic, the raw table and the marts."""

from orderflow.sources.tables import (
    read_order_messages,
    read_order_stream,
    read_product_catalog,
    read_raw_orders,
    read_table,
)
from orderflow.sources.sinks import (
    append_raw_orders,
    jdbc_options,
    overwrite_batch,
    publish_to_kafka,
    publish_view,
    replace_table,
)

__all__ = [
    "append_raw_orders",
    "jdbc_options",
    "overwrite_batch",
    "publish_to_kafka",
    "publish_view",
    "read_order_messages",
    "read_order_stream",
    "read_product_catalog",
    "read_raw_orders",
    "read_table",
    "replace_table",
]
