"""Products: their names and categories over time, and which of them sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.ranking import previous_within_groups
from orderflow.operators.staging import INT_ORDERS_ENRICHED_SQL, STG_ORDERS_SQL


def product_history(stg: DataFrame) -> DataFrame:
    """Dated versions of each product's name and category.

    A version lasts as long as a product's orders, by event time, carry the same name
    and category, whatever their letter case. Its text is that of its first order. The
    orders of a best-selling product are compared in many partitions; only the rows
    that begin a version are then numbered per product."""
    named = stg.where(F.col("product_id").isNotNull()).select(
        "product_id", "event_ts", "product_name", "category",
        F.struct(F.lower("product_name").alias("name"), F.lower("category").alias("category")).alias("label"),
    )
    order = [F.asc("event_ts"), F.asc("label.name"), F.asc("label.category"), F.asc("product_name"), F.asc("category")]
    begun = previous_within_groups(named.distinct(), ["product_id"], order, "label", "before").where(~F.col("before").eqNullSafe(F.col("label")))
    versions = Window.partitionBy("product_id").orderBy(*order)
    until = F.lead("event_ts").over(versions)
    return begun.select(
        "product_id",
        F.row_number().over(versions).cast("bigint").alias("version"),
        "product_name",
        "category",
        F.col("event_ts").alias("valid_from"),
        until.alias("valid_to"),
        F.lead(F.lit(True)).over(versions).isNull().alias("is_current"),
    )


def products_bought_together(enriched: DataFrame) -> DataFrame:
    """Pairs of products that at least one customer bought, in whatever orders.

    ``lift`` compares the customers who bought both with the number that chance would
    give if the two sold independently. Customers with the same products are merged
    before pairs are made, so the work follows the number of different baskets, and the
    pairs of each basket are summed in every task before they are shuffled."""
    sold = enriched.where(F.col("is_successful") & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = (
        sold.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .groupBy("basket").agg(F.count("*").alias("buyers"))
    )
    member = baskets.select("buyers", "basket", F.posexplode("basket").alias("place", "product_a"))
    rest = F.slice("basket", F.col("place") + 2, F.size("basket"))
    pairs = (
        member.select("buyers", "product_a", F.explode(rest).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.sum("buyers").alias("customers"))
    )
    each = member.groupBy("product_a").agg(F.sum("buyers").alias("customers_a"))
    other = each.select(F.col("product_a").alias("product_b"), F.col("customers_a").alias("customers_b"))
    everyone = baskets.agg(F.sum("buyers")).scalar()
    lift = F.col("customers").cast("double") * everyone / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.join(each, "product_a").join(other, "product_b").select(
        "product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift")
    )


PRODUCT_HISTORY_SQL = f"""
WITH ordered AS (
  SELECT *, lower(product_name) AS name, lower(category) AS kind,
         row_number() OVER (PARTITION BY product_id ORDER BY event_ts, lower(product_name) NULLS FIRST,
           lower(category) NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST) AS place
  FROM ({STG_ORDERS_SQL}) AS stg WHERE product_id IS NOT NULL),
begun AS (
  SELECT o.* FROM ordered o LEFT JOIN ordered p ON p.product_id = o.product_id AND p.place = o.place - 1
  WHERE o.place = 1 OR o.name IS DISTINCT FROM p.name OR o.kind IS DISTINCT FROM p.kind)
SELECT product_id, row_number() OVER w AS version, product_name, category, event_ts AS valid_from,
       lead(event_ts) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM begun WINDOW w AS (PARTITION BY product_id ORDER BY place)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM ({INT_ORDERS_ENRICHED_SQL}) AS e
  WHERE is_successful AND user_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers,
       any_value(x.buyers) AS customers_a, any_value(y.buyers) AS customers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT user_id) FROM bought)
         / (any_value(x.buyers)::DOUBLE * any_value(y.buyers)) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
