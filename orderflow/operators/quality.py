"""Declarative data-quality rules and the checks built on them.

A rule passes when it finds no failures, and it never changes data. All the
not-NULL and accepted-values rules of one model are fused into a single
aggregate pass; a uniqueness rule is one ``groupBy`` whose partial
aggregation keeps even a very frequent key cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.measures import count_where
from orderflow.functions.text import title_case_words, trim_spaces
from orderflow.operators.staging import STG_ORDERS_SQL, TITLE_CASE_CITY_SQL
from orderflow.schema import ORDER_STATUSES

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

# The declared rules: model -> list of (column, rule).
DECLARED_RULES = {
    "stg_orders": [
        ("order_id", NOT_NULL),
        ("order_id", UNIQUE),
        ("user_id", NOT_NULL),
        ("amount", NOT_NULL),
        ("status", NOT_NULL),
        ("status", ACCEPTED_VALUES),
        ("city", NOT_NULL),
    ],
    "mart_daily_revenue": [
        ("order_date", NOT_NULL),
        ("city", NOT_NULL),
        ("gross_revenue", NOT_NULL),
    ],
    "mart_top_products": [
        ("product_id", NOT_NULL),
        ("product_id", UNIQUE),
        ("revenue_rank", NOT_NULL),
    ],
    "mart_order_funnel": [
        ("order_date", NOT_NULL),
        ("city", NOT_NULL),
        ("delivery_rate_pct", NOT_NULL),
    ],
}

ACCEPTED = {("stg_orders", "status"): ORDER_STATUSES}


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Failing rows of a not-NULL rule."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: str | list[str]) -> DataFrame:
    """Failing values of a uniqueness rule on one column or a combination:
    each repeated value with its row count. Rows with a NULL in the key are
    not checked."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Failing values of an accepted-values rule: each distinct non-NULL value
    outside ``values``, compared exactly, with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _rule_failures(model: str, df: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per rule of ``model``: (model, column_name, rule, failures).

    not-NULL and accepted-values rules are fused into one aggregate over the
    model; each uniqueness rule is a scalar subquery over its own
    ``groupBy``. Expressions are written as SQL text so each is handed to
    the JVM in one call."""
    fused = {}
    for column, rule in rules:
        if rule == NOT_NULL:
            fused[(column, rule)] = f"count_if(`{column}` IS NULL)"
        elif rule == ACCEPTED_VALUES:
            accepted = ", ".join(f"'{v}'" for v in ACCEPTED[(model, column)])
            fused[(column, rule)] = f"count(DISTINCT CASE WHEN `{column}` NOT IN ({accepted}) THEN `{column}` END)"
    names = {key: f"r{i}" for i, key in enumerate(fused)}
    scalar_row = df.selectExpr(*[f"{expr} AS {names[key]}" for key, expr in fused.items()]) if fused else None
    entries = []
    for column, rule in rules:
        if (column, rule) in names:
            entries.append(F.expr(
                f"named_struct('column_name', '{column}', 'rule', '{rule}', "
                f"'failures', CAST({names[(column, rule)]} AS BIGINT))"
            ))
        else:
            failures = check_unique(df, column).agg(F.count(F.lit(1))).scalar()
            entries.append(F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                                    failures.cast("bigint").alias("failures")))
    base = scalar_row if scalar_row is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*entries))).selectExpr(
        f"'{model}' AS model", "column_name", "rule", "failures"
    )


def run_quality_tests(models: dict[str, DataFrame], rules: dict[str, list[tuple[str, str]]] = DECLARED_RULES) -> DataFrame:
    """Run every declared rule on its model; one row per rule with the failure
    count and whether it passed. ``models`` maps model name to DataFrame."""
    parts = [_rule_failures(name, models[name], model_rules) for name, model_rules in rules.items()]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def duplicate_order_ids(stg: DataFrame) -> DataFrame:
    """Order ids occurring in more than one staged row, with their row count
    and number of distinct statuses."""
    return (
        stg.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("status").alias("statuses"))
        .where("rows > 1")
    )


def unaccepted_status_values(raw: DataFrame) -> DataFrame:
    """Stored statuses outside the accepted five, compared exactly."""
    return check_accepted_values(raw, "status", ORDER_STATUSES)


NOT_NULL_CHECKED = ["order_id", "user_id", "amount", "status", "city"]


def null_column_names(columns: list[str]) -> Column:
    """Names of the given columns that are NULL in this row, sorted."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(columns)]))


def not_null_violations(stg: DataFrame, columns: list[str] = NOT_NULL_CHECKED) -> DataFrame:
    """Staged rows where any checked column is NULL, naming those columns."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return stg.where(any_null).select(
        "order_id", "user_id", "product_id", "event_ts", "ingested_at", null_column_names(columns).alias("null_columns")
    )


def repeated_order_events(raw: DataFrame) -> DataFrame:
    """Composite-key check on (order_id, status, event_ts): keys landed more
    than once, with their rows and the distinct batches they landed in."""
    return (
        raw.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "status", "event_ts")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ingested_at").alias("batches"))
        .where("rows > 1")
    )


def product_name_conflicts(stg: DataFrame) -> DataFrame:
    """Product ids carrying more than one (name, category) pair after
    staging's trimming; NULL counts as a value. Exactly these ids give the
    product mart more than one row."""
    return (
        stg.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_distinct(F.struct("product_name", "category")).alias("variants"),
            F.array_sort(F.collect_set("product_name")).alias("names"),
        )
        .where("variants > 1")
    )


def city_spelling_variants(raw: DataFrame) -> DataFrame:
    """Normalised cities that more than one stored spelling maps to."""
    spelled = raw.where(F.col("city").isNotNull()).select(
        title_case_words(trim_spaces(F.col("city"))).alias("normalised"), F.col("city").alias("spelling")
    )
    return (
        spelled.groupBy("normalised")
        .agg(
            F.count_distinct("spelling").alias("variants"),
            F.array_sort(F.collect_set("spelling")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where("variants > 1")
        .select(F.col("normalised").alias("city"), "variants", "spellings", "rows")
    )


def order_price_audit(stg: DataFrame, catalog: DataFrame) -> DataFrame:
    """Staged rows whose product is unknown to the catalog, whose unit price
    differs from list price, or whose amount is not unit price times
    quantity, with the issues found (sorted)."""
    prices = catalog.select("product_id", "list_price")
    joined = stg.join(prices, "product_id", "left")
    known = F.col("list_price").isNotNull()
    issues = F.array_compact(
        F.array(
            F.when(
                F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
                & (F.col("amount") != F.col("unit_price") * F.col("quantity")),
                F.lit("amount_differs"),
            ),
            F.when(known & F.col("unit_price").isNotNull() & (F.col("unit_price") != F.col("list_price")),
                   F.lit("price_differs")),
            F.when(~known, F.lit("unknown_product")),
        )
    )
    return joined.select(
        "order_id", "product_id", "event_ts", "ingested_at", "quantity", "unit_price", "list_price", "amount",
        issues.alias("issues"),
    ).where(F.size("issues") > 0)


# Equivalent SQL (DuckDB dialect) over ``raw_orders`` and ``product_catalog``,
# used to test the checks above against an independent engine.
_STG = f"({STG_ORDERS_SQL}) AS s"


def _not_null_sql(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS rule, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS failures FROM {source}")


def _unique_sql(model: str, source: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS rule, "
            f"CAST(count(*) AS BIGINT) AS failures FROM (SELECT {column} FROM {source} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1) AS u")


def _quality_sources() -> dict[str, str]:
    from orderflow.operators.marts import MART_DAILY_REVENUE_SQL, MART_ORDER_FUNNEL_SQL, MART_TOP_PRODUCTS_SQL

    return {
        "stg_orders": _STG,
        "mart_daily_revenue": f"({MART_DAILY_REVENUE_SQL}) AS m",
        "mart_top_products": f"({MART_TOP_PRODUCTS_SQL}) AS m",
        "mart_order_funnel": f"({MART_ORDER_FUNNEL_SQL}) AS m",
    }


def _run_quality_tests_sql() -> str:
    parts = []
    sources = _quality_sources()
    for model, rules in DECLARED_RULES.items():
        for column, rule in rules:
            if rule == NOT_NULL:
                parts.append(_not_null_sql(model, sources[model], column))
            elif rule == UNIQUE:
                parts.append(_unique_sql(model, sources[model], column))
            else:
                accepted = ", ".join(f"'{v}'" for v in ACCEPTED[(model, column)])
                parts.append(
                    f"SELECT '{model}' AS model, '{column}' AS column_name, 'accepted_values' AS rule, "
                    f"CAST(count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({accepted})) AS BIGINT) "
                    f"AS failures FROM {sources[model]}"
                )
    return "SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ") AS r"


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT status) AS BIGINT) AS statuses
FROM {_STG} WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

UNACCEPTED_STATUS_VALUES_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS rows FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'confirmed', 'shipped', 'delivered', 'cancelled')
GROUP BY status
"""

NOT_NULL_VIOLATIONS_SQL = f"""
SELECT order_id, user_id, product_id, event_ts, ingested_at,
       list_filter([CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN city IS NULL THEN 'city' END,
                    CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN status IS NULL THEN 'status' END,
                    CASE WHEN user_id IS NULL THEN 'user_id' END], lambda x: x IS NOT NULL) AS null_columns
FROM {_STG}
WHERE order_id IS NULL OR user_id IS NULL OR amount IS NULL OR status IS NULL OR city IS NULL
"""

REPEATED_ORDER_EVENTS_SQL = """
SELECT order_id, status, event_ts, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS batches
FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id, status, event_ts HAVING count(*) > 1
"""

PRODUCT_NAME_CONFLICTS_SQL = f"""
SELECT product_id, CAST(count(DISTINCT {{'n': product_name, 'c': category}}) AS BIGINT) AS variants,
       list_sort(list_distinct(list(product_name))) AS names
FROM {_STG} WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT {{'n': product_name, 'c': category}}) > 1
"""

CITY_SPELLING_VARIANTS_SQL = f"""
SELECT city_norm AS city, CAST(count(DISTINCT city) AS BIGINT) AS variants,
       list_sort(list_distinct(list(city))) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT city, {TITLE_CASE_CITY_SQL} AS city_norm FROM raw_orders WHERE city IS NOT NULL) AS c
GROUP BY city_norm HAVING count(DISTINCT city) > 1
"""

ORDER_PRICE_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT s.order_id, s.product_id, s.event_ts, s.ingested_at, s.quantity, s.unit_price, p.list_price, s.amount,
         list_filter([
           CASE WHEN s.unit_price IS NOT NULL AND s.quantity IS NOT NULL
                 AND s.amount <> s.unit_price * s.quantity THEN 'amount_differs' END,
           CASE WHEN p.product_id IS NOT NULL AND s.unit_price IS NOT NULL
                 AND s.unit_price <> p.list_price THEN 'price_differs' END,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS issues
  FROM {_STG} LEFT JOIN product_catalog AS p ON s.product_id = p.product_id) AS t
WHERE len(issues) > 0
"""

RUN_QUALITY_TESTS_SQL = _run_quality_tests_sql()
