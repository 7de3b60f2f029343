"""Aggregate marts over the enriched order model.

Each mart is one ``groupBy().agg()``: Spark aggregates partially before the
shuffle (map-side combine), so a hot key such as a best-selling product sends
one partial row per task, not its raw rows. Exact distinct counts add an
``Expand`` and a second, equally pre-aggregated shuffle. Ranks run only on
the aggregated rows (one per product), never on event-level rows.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.measures import avg_as_double, count_where, exact_pct, sum_where
from orderflow.operators import staging
from orderflow.operators.ranking import sequence_within_groups
from orderflow.operators.staging import successful_orders
from orderflow.schema import ORDER_STATUSES

DAILY_REVENUE_KEYS = ["order_date", "city", "category"]
FUNNEL_KEYS = ["order_date", "city", "payment_type", "value_bucket"]
PRODUCT_KEYS = ["product_id", "product_name", "category"]


@cache
def daily_revenue_measures() -> tuple:
    """The daily revenue mart's aggregates (built once and reused)."""
    return (
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("amount").cast("decimal(20,2)").alias("gross_revenue"),
        avg_as_double(F.sum("amount"), F.count(F.lit(1))).alias("avg_order_value"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        count_where(F.col("is_high_value")).alias("high_value_orders"),
    )


def mart_daily_revenue(enriched: DataFrame) -> DataFrame:
    """Successful orders per (order_date, city, category): distinct orders and
    customers, revenue, average order value, units and high-value orders.
    A group holding only cancelled orders does not appear."""
    return successful_orders(enriched).groupBy(*DAILY_REVENUE_KEYS).agg(*daily_revenue_measures())


def mart_order_funnel(enriched: DataFrame) -> DataFrame:
    """Status counts, delivery and cancellation rates and net revenue per
    (order_date, city, payment_type, value_bucket), cancelled orders included."""
    measures, rates = _funnel_expressions()
    return enriched.groupBy(*FUNNEL_KEYS).agg(*measures).select(*rates)


@cache
def _funnel_expressions() -> tuple[tuple, tuple]:
    measures = (
        F.count_distinct("order_id").alias("total_orders"),
        *[count_where(F.col("status") == s).alias(s) for s in ORDER_STATUSES],
        sum_where(F.col("is_successful"), F.col("amount")).cast("decimal(20,2)").alias("net_revenue"),
    )
    rates = (
        *[F.col(c) for c in FUNNEL_KEYS],
        F.col("total_orders"),
        *[F.col(s) for s in ORDER_STATUSES],
        exact_pct("delivered", "total_orders").alias("delivery_rate_pct"),
        exact_pct("cancelled", "total_orders").alias("cancellation_rate_pct"),
        F.col("net_revenue"),
    )
    return measures, rates


def revenue_rank(product_stats: DataFrame) -> DataFrame:
    """Rank by revenue, descending, over all rows; ties share a rank and
    leave a gap."""
    return sequence_within_groups(product_stats, [], [F.desc("total_revenue")], "revenue_rank", ties=True)


def category_revenue_rank(product_stats: DataFrame) -> DataFrame:
    """The same rank within each category (NULL category is one category)."""
    return sequence_within_groups(
        product_stats, ["category"], [F.desc("total_revenue")], "category_revenue_rank", ties=True
    )


def mart_top_products(enriched: DataFrame) -> DataFrame:
    """Per (product_id, product_name, category): orders, successful revenue,
    units and average, cancellations and rate, ranked by revenue overall and
    within its category. No row limit."""
    stats = enriched.groupBy(*PRODUCT_KEYS).agg(*_product_measures())
    stats = stats.withColumn("cancellation_rate_pct", exact_pct("cancelled_orders", "total_orders"))
    return category_revenue_rank(revenue_rank(stats)).select(
        *PRODUCT_KEYS,
        "total_orders",
        "total_revenue",
        "total_units_sold",
        "avg_order_value",
        "cancelled_orders",
        "cancellation_rate_pct",
        "revenue_rank",
        "category_revenue_rank",
    )


@cache
def _product_measures() -> tuple:
    ok = F.col("is_successful")
    return (
        F.count_distinct("order_id").alias("total_orders"),
        sum_where(ok, F.col("amount")).cast("decimal(20,2)").alias("total_revenue"),
        sum_where(ok, F.col("quantity")).cast("bigint").alias("total_units_sold"),
        avg_as_double(F.sum(F.when(ok, F.col("amount"))), F.count(F.when(ok, F.col("amount")))).alias(
            "avg_order_value"
        ),
        count_where(F.col("status") == "cancelled").alias("cancelled_orders"),
    )


def sort_daily_revenue(mart: DataFrame) -> DataFrame:
    """Presentation order: newest date first, then highest revenue."""
    return mart.orderBy(F.desc("order_date"), F.desc("gross_revenue"), "city", "category")


def sort_order_funnel(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.desc("order_date"), F.desc("total_orders"), *FUNNEL_KEYS[1:])


def sort_top_products(mart: DataFrame) -> DataFrame:
    return mart.orderBy("revenue_rank", *PRODUCT_KEYS)


def revenue_summary(daily: DataFrame) -> DataFrame:
    """Totals over the daily revenue mart. Per-group distinct counts are
    summed, so an order or customer in several groups counts once per group."""
    return daily.agg(
        F.sum("gross_revenue").cast("decimal(30,2)").alias("total_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("unique_customers").cast("bigint").alias("unique_customers"),
    )


def revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers of successful orders at every
    level of month, city and category, from all of them down to none.

    Distinct counts don't add up. So the groups of each order and each customer are
    collected first, and every level then counts an id once in each group it reaches."""
    keys = ["month", "city", "category"]
    rows = successful_orders(enriched).withColumn("month", F.trunc("order_date", "month"))
    revenue = rows.cube(*keys).agg(F.grouping_id().cast("int").alias("_left_out"), F.sum("amount").alias("revenue"))
    ids = F.array(*[F.struct(F.lit(of).alias("_of"), F.col(id_).alias("_id")) for of, id_ in (("orders", "order_id"), ("customers", "user_id"))])
    groups = (
        rows.select(*keys, F.inline(ids)).where("_id IS NOT NULL")
        .groupBy("_of", "_id").agg(F.collect_set(F.struct(*keys)).alias("_groups"))
    )

    def reached(left_out: int):
        kept = lambda group: [F.when(F.lit(not left_out & bit), group[key]).alias(key) for key, bit in zip(keys, (4, 2, 1))]
        return F.array_distinct(F.transform("_groups", lambda group: F.struct(F.lit(left_out).alias("_left_out"), *kept(group))))

    each = groups.select("_of", F.inline(F.flatten(F.array(*[reached(left_out) for left_out in range(8)]))))
    counts = each.groupBy("_left_out", *keys).agg(*[F.count_if(F.col("_of") == of).alias(of) for of in ("orders", "customers")])
    both = revenue.unionByName(counts, allowMissingColumns=True).groupBy("_left_out", *keys)
    levels = both.agg(
        *[F.coalesce(F.sum(of), F.lit(0)).cast("bigint").alias(of) for of in ("orders", "customers")],
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    names = [F.when(F.col("_left_out").bitwiseAND(bit) == 0, key) for key, bit in zip(keys, (4, 2, 1))]
    level = F.when(F.col("_left_out") == 7, "all").otherwise(F.concat_ws(",", *names))
    return levels.select(level.alias("level"), *keys, "orders", "customers", "revenue")


def city_daily_revenue(enriched: DataFrame, refreshed_at) -> DataFrame:
    """Order count, revenue, average and largest order per date and city over
    all statuses, stamped with the refresh time ``refreshed_at`` (a Column,
    e.g. a scalar subquery, or a literal)."""
    return enriched.groupBy("order_date", "city").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
        avg_as_double(F.sum("amount"), F.count(F.lit(1))).alias("avg_order_value"),
        F.max("amount").alias("max_order"),
    ).select(
        F.col("order_date").alias("revenue_date"),
        "city",
        "order_count",
        "total_revenue",
        "avg_order_value",
        "max_order",
        refreshed_at.cast("timestamp").alias("refreshed_at"),
    )


def city_status_share(enriched: DataFrame) -> DataFrame:
    """Each status as a percentage of its city's rows. The window runs on the
    aggregated (city, status) rows, at most a handful per city."""
    counts = enriched.groupBy("city", "status").agg(F.count(F.lit(1)).alias("order_count"))
    city_rows = F.sum("order_count").over(Window.partitionBy("city"))
    return counts.select(
        "city", "status", "order_count", (F.col("order_count") * F.lit(100.0) / city_rows).alias("pct_of_city")
    )


def top_products_by_revenue(enriched: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products (by product_id) with most revenue over all statuses,
    with order count, average amount and revenue rank.

    The top-k is a ``TakeOrderedAndProject`` (each task keeps its own k rows);
    the rank is then computed on those k rows, which is exact because every
    product with more revenue is among them."""
    stats = enriched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("times_ordered"),
        F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
        avg_as_double(F.sum("amount"), F.count("amount")).alias("avg_price"),
    )
    top = stats.orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_id")).limit(k)
    ranked = top.withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("bigint"))
    return ranked.select("product_id", "times_ordered", "total_revenue", "avg_price", "revenue_rank")


# Equivalent SQL (DuckDB dialect) over a ``raw_orders`` view, used to test the
# marts above against an independent engine. Exact percentages are computed in
# integers as in ``exact_pct``.
_ENRICHED = f"({staging.INT_ORDERS_ENRICHED_SQL}) AS e"


def _pct_sql(part: str, whole: str) -> str:
    return (f"CAST(CAST((({part}) * 20000 + ({whole})) // (2 * nullif({whole}, 0)) AS DECIMAL(38,0)) "
            f"/ 100 AS DECIMAL(38,2))")


MART_DAILY_REVENUE_SQL = f"""
SELECT order_date, city, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_customers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS gross_revenue,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(count(*) FILTER (WHERE is_high_value) AS BIGINT) AS high_value_orders
FROM {_ENRICHED}
WHERE is_successful
GROUP BY order_date, city, category
"""

MART_ORDER_FUNNEL_SQL = f"""
SELECT order_date, city, payment_type, value_bucket, total_orders,
       placed, confirmed, shipped, delivered, cancelled,
       {_pct_sql('delivered', 'total_orders')} AS delivery_rate_pct,
       {_pct_sql('cancelled', 'total_orders')} AS cancellation_rate_pct,
       net_revenue
FROM (
  SELECT order_date, city, payment_type, value_bucket,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(count(*) FILTER (WHERE status = 'placed') AS BIGINT) AS placed,
         CAST(count(*) FILTER (WHERE status = 'confirmed') AS BIGINT) AS confirmed,
         CAST(count(*) FILTER (WHERE status = 'shipped') AS BIGINT) AS shipped,
         CAST(count(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
         CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled,
         CAST(sum(CASE WHEN is_successful THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS net_revenue
  FROM {_ENRICHED}
  GROUP BY order_date, city, payment_type, value_bucket) AS g
"""

MART_TOP_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, total_orders, total_revenue, total_units_sold,
       avg_order_value, cancelled_orders,
       {_pct_sql('cancelled_orders', 'total_orders')} AS cancellation_rate_pct,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank,
       CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS BIGINT) AS category_revenue_rank
FROM (
  SELECT product_id, product_name, category,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
         CAST(sum(CASE WHEN is_successful THEN amount ELSE 0 END) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(CASE WHEN is_successful THEN quantity ELSE 0 END) AS BIGINT) AS total_units_sold,
         CAST(sum(CASE WHEN is_successful THEN amount END) AS DOUBLE)
           / nullif(count(CASE WHEN is_successful THEN amount END), 0) AS avg_order_value,
         CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS cancelled_orders
  FROM {_ENRICHED}
  GROUP BY product_id, product_name, category) AS g
"""

REVENUE_SUMMARY_SQL = f"""
SELECT CAST(sum(gross_revenue) AS DECIMAL(30,2)) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers
FROM ({MART_DAILY_REVENUE_SQL}) AS d
"""

CITY_DAILY_REVENUE_SQL = f"""
SELECT order_date AS revenue_date, city,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_order_value,
       max(amount) AS max_order,
       (SELECT max(ingested_at) FROM raw_orders) AS refreshed_at
FROM {_ENRICHED}
GROUP BY order_date, city
"""

CITY_STATUS_SHARE_SQL = f"""
SELECT city, status, order_count,
       order_count * 100.0 / sum(order_count) OVER (PARTITION BY city) AS pct_of_city
FROM (SELECT city, status, CAST(count(*) AS BIGINT) AS order_count FROM {_ENRICHED} GROUP BY city, status) AS g
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_id, times_ordered, total_revenue, avg_price,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS BIGINT) AS revenue_rank
FROM (
  SELECT product_id, CAST(count(*) AS BIGINT) AS times_ordered,
         CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue,
         CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_price
  FROM {_ENRICHED}
  GROUP BY product_id
  ORDER BY total_revenue DESC, product_id ASC NULLS LAST
  LIMIT 100) AS t
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(month, city, category) WHEN 7 THEN 'all' ELSE concat_ws(',',
         CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
         CASE WHEN grouping(category) = 0 THEN 'category' END) END AS level,
       month, city, category, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
       CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM {_ENRICHED} WHERE is_successful) AS t
GROUP BY CUBE (month, city, category)
"""
