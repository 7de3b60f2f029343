"""Model refresh: publish the views, rebuild the marts, keep marts current.

``refresh_models`` rebuilds in dependency order: the staging and enriched
models become named views (recomputed on every read), and each mart is
recomputed in full and swapped in atomically (see ``replace_table``). The
incremental paths merge only what newly landed rows touch.
"""

from __future__ import annotations

import re
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import customers, marts, orders, quality, staging
from orderflow.operators.ranking import join_null_safe
from orderflow.sources.sinks import publish_view, replace_buckets, replace_table

MART_DATABASE = "analytics"
EXPORT_DATABASE = "dashboards"

MART_BUILDERS = {
    "mart_daily_revenue": marts.mart_daily_revenue,
    "mart_order_funnel": marts.mart_order_funnel,
    "mart_top_products": marts.mart_top_products,
}

# The order each mart is stored in, and the column that holds its revenue.
MART_ORDERS = {
    "mart_daily_revenue": (marts.sort_daily_revenue, "gross_revenue"),
    "mart_order_funnel": (marts.sort_order_funnel, "net_revenue"),
    "mart_top_products": (marts.sort_top_products, "total_revenue"),
}


def store_marts(spark: SparkSession, raw: DataFrame, database: str, root: str | None = None) -> list[tuple]:
    """Rebuild each mart and replace its table, sorted in its declared order.

    Returns the name, row count and revenue of each, observed on the write itself.
    Every mart scans only its own columns of the raw table; nothing is cached."""
    stored = []
    for name, build in MART_BUILDERS.items():
        sort, revenue = MART_ORDERS[name]
        seen = Observation(f"store_{name}")
        total = F.sum(revenue).cast("decimal(30,2)").alias("revenue")
        mart = sort(build(staging.enriched_orders(raw))).observe(seen, F.count(F.lit(1)).alias("rows"), total)
        replace_table(spark, mart, database, name, root)
        stored.append((name, int(seen.get.get("rows") or 0), seen.get.get("revenue") or Decimal(0)))
    return stored


def publish_models(spark: SparkSession, raw_path: str) -> None:
    """Publish ``stg_orders`` and ``int_orders_enriched`` as views of the raw table."""
    source = raw_path.replace("`", "``")
    publish_view(spark, "stg_orders", staging.STG_ORDERS_VIEW.format(raw=f"parquet.`{source}`"))
    publish_view(spark, "int_orders_enriched", staging.INT_ORDERS_ENRICHED_VIEW)


def refresh_models(spark: SparkSession, raw_path: str, database: str = MART_DATABASE,
                   root: str | None = None) -> DataFrame:
    """Publish ``stg_orders`` and ``int_orders_enriched`` as views of the raw table
    at ``raw_path``, replace the three marts, and return each model's row count
    after the run (five rows)."""
    publish_models(spark, raw_path)
    staged_rows = spark.table("stg_orders").count()
    counts = [("stg_orders", staged_rows), ("int_orders_enriched", staged_rows)]
    counts += [(name, rows) for name, rows, _ in store_marts(spark, spark.read.parquet(raw_path), database, root)]
    return spark.createDataFrame(counts, "model string, row_count bigint")


def export_marts(spark: SparkSession, raw: DataFrame, database: str = EXPORT_DATABASE,
                 root: str | None = None) -> DataFrame:
    """Store the three marts for dashboards and return a manifest with the row count
    and revenue of each. Marts that disagree on revenue are an error."""
    stored = store_marts(spark, raw, database, root)
    if len({revenue for _, _, revenue in stored}) > 1:
        raise ValueError(f"the marts' revenues differ: {stored}")
    return spark.createDataFrame(stored, "mart string, row_count bigint, revenue decimal(30,2)")


def check_models(spark: SparkSession, database: str = MART_DATABASE) -> DataFrame:
    """Run the declared quality rules on the published ``stg_orders`` view and
    the mart tables of the last refresh, as a data team runs its tests right
    after a build. Reading the stored marts (small tables) instead of
    recomputing them keeps the run cheap at any raw-table size."""
    models = {"stg_orders": spark.table("stg_orders")}
    for name in MART_BUILDERS:
        models[name] = spark.table(f"`{database}`.`{name}`")
    return quality.run_quality_tests(models)


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern as an anchored regular expression."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "^" + "".join(out) + "$"


def mart_row_counts(spark: SparkSession, database: str = MART_DATABASE, pattern: str = "mart_%") -> DataFrame:
    """Row count of every table in ``database`` whose name matches the LIKE
    ``pattern``; empty when none does. Only table names pass through the
    driver."""
    schema = "table_name string, row_count bigint"
    if not spark.catalog.databaseExists(database):
        return spark.createDataFrame([], schema)
    regex = re.compile(like_to_regex(pattern))
    names = sorted(t.name for t in spark.catalog.listTables(database) if regex.match(t.name) and not t.isTemporary)
    if not names:
        return spark.createDataFrame([], schema)
    parts = [
        spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def merge_daily_revenue(mart: DataFrame, all_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Bring a daily revenue mart up to date with newly landed raw rows.

    Only the (order_date, city, category) keys that new successful rows reach
    are recomputed, from all raw rows of those keys; every other key of
    ``mart`` is kept as it is. Distinct counts stay exact because affected
    keys are recomputed whole. With no new rows the mart is unchanged.

    The affected keys are few (one refresh interval's worth), so adaptive
    execution broadcasts them into the semi and anti joins; the recompute
    also reads only raw rows from the earliest affected order date on, a
    filter that reaches the Parquet scan."""
    keys = marts.DAILY_REVENUE_KEYS
    affected = (
        staging.successful_orders(staging.enriched_orders(new_raw)).select(*keys).distinct()
    )
    earliest = affected.agg(F.min("order_date")).first()[0]
    if earliest is None:
        return mart
    recent_raw = all_raw.where(F.col("event_ts") >= F.lit(earliest).cast("timestamp"))
    touched = join_null_safe(staging.enriched_orders(recent_raw), affected, keys, "left_semi")
    recomputed = marts.mart_daily_revenue(touched)
    kept = join_null_safe(mart, affected, keys, "left_anti")
    return kept.unionByName(recomputed)


def incremental_daily_revenue(spark: SparkSession, raw: DataFrame, database: str = MART_DATABASE,
                              table: str = "daily_revenue_incremental", root: str | None = None,
                              window_days: int = 1) -> DataFrame:
    """Build the daily revenue mart from rows landed before a cut-off, then
    merge the rows landed since (the last ``window_days`` before the newest
    ``ingested_at``). Both steps are stored; returns the stored mart."""
    earlier, later = split_by_landing(raw, window_days)
    replace_table(spark, marts.mart_daily_revenue(staging.enriched_orders(earlier)), database, table, root)
    merged = merge_daily_revenue(spark.table(f"`{database}`.`{table}`"), raw, later)
    replace_table(spark, merged, database, table, root)
    return spark.table(f"`{database}`.`{table}`")


def upsert_order_state(spark: SparkSession, new_raw: DataFrame, database: str = MART_DATABASE,
                       table: str = "order_state", root: str | None = None, buckets: int = 16) -> DataFrame:
    """Merge newly landed raw rows into the order-state table keyed by order
    id, updating known orders and inserting new ones; returns the state.

    Beside the state, ``<table>_events`` keeps each order's distinct (status,
    event_ts) events with the latest row of each, so merging rows already seen
    changes nothing and the state always equals ``order_current_state`` over all
    rows merged so far. Both tables are divided into ``buckets`` by order id, a number
    to choose once, by the table's size; a merge reads and writes only the buckets of
    the orders it brings."""
    log = f"{table}_events"
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    incoming = staging.stg_orders(new_raw)
    touched = [row[0] for row in incoming.select(bucket.alias("bucket")).distinct().collect()]
    if spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{log}"):
        known = spark.table(f"`{database}`.`{log}`").where(F.col("bucket").isin(touched)).drop("bucket")
        events = orders.merge_order_state(known, incoming)
    else:
        events = orders.order_event_keys(incoming)
    replace_buckets(events.withColumn("bucket", bucket), database, log, root=root)
    merged = spark.table(f"`{database}`.`{log}`").where(F.col("bucket").isin(touched))
    replace_buckets(orders.state_from_events(merged).withColumn("bucket", bucket), database, table, root=root)
    return spark.table(f"`{database}`.`{table}`").drop("bucket")


def add_customer_days(spark: SparkSession, new_raw: DataFrame, database: str = MART_DATABASE,
                      table: str = "customer_days", root: str | None = None) -> DataFrame:
    """Add newly landed raw rows to the kept table of customers' active days, which
    answers any range of dates without the raw rows; returns the whole table.

    It is divided by month, and only the months of the new orders are read and written."""
    month = F.date_format("order_date", "yyyy-MM")
    new = customers.customer_days(staging.enriched_orders(new_raw))
    if spark.catalog.databaseExists(database) and spark.catalog.tableExists(f"{database}.{table}"):
        touched = [row[0] for row in new.select(month).distinct().collect()]
        known = spark.table(f"`{database}`.`{table}`").where(F.col("month").isin(touched)).drop("month")
        new = known.unionByName(new).distinct()
    # Regrouped in parts of bounded size, so that no task both groups and sorts a large share.
    regrouped = new.withColumn("month", month).hint("rebalance", "month")
    replace_buckets(regrouped, database, table, "month", root)
    return spark.table(f"`{database}`.`{table}`").drop("month")


def split_by_landing(raw: DataFrame, window_days: int = 1) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``window_days`` ahead of the newest ``ingested_at``
    (or with none), and rows landed since."""
    as_of = raw.agg(F.max("ingested_at")).first()[0]
    if as_of is None:
        return raw, raw.limit(0)
    cutoff = F.lit(as_of) - F.make_dt_interval(F.lit(window_days))
    earlier = raw.where((F.col("ingested_at") < cutoff) | F.col("ingested_at").isNull())
    return earlier, raw.where(F.col("ingested_at") >= cutoff)
