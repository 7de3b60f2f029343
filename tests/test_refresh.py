"""Model refresh, mart discovery and the incremental merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderflow.operators import marts, orders, staging
from orderflow.plans import refresh
from orderflow.sources.sinks import replace_buckets


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refresh_is_repeatable_and_counts_models(spark, sf_small):
    path = f"{sf_small}/raw_orders.parquet"
    raw = spark.read.parquet(path)
    db = "refresh_check"
    assert refresh.mart_row_counts(spark, db).count() == 0
    first = {r["model"]: r["row_count"] for r in refresh.refresh_models(spark, path, database=db).collect()}
    daily = _rows(spark.table(f"{db}.mart_daily_revenue"))
    second = {r["model"]: r["row_count"] for r in refresh.refresh_models(spark, path, database=db).collect()}
    assert first == second
    assert _rows(spark.table(f"{db}.mart_daily_revenue")) == daily
    assert first["stg_orders"] == staging.stg_orders(raw).count() == first["int_orders_enriched"]
    counts = {r["table_name"]: r["row_count"] for r in refresh.mart_row_counts(spark, db).collect()}
    assert counts == {k: first[k] for k in ("mart_daily_revenue", "mart_order_funnel", "mart_top_products")}
    assert spark.table("stg_orders").count() == first["stg_orders"]
    stored = {(r["model"], r["column_name"], r["rule"]): r["failures"] for r in refresh.check_models(spark, db).collect()}
    assert len(stored) == 16
    from orderflow.plans import jobs

    inline = {(r["model"], r["column_name"], r["rule"]): r["failures"] for r in jobs.run_quality_tests(spark, sf_small).collect()}
    assert stored == inline


def test_like_pattern():
    import re

    rx = re.compile(refresh.like_to_regex("mart_%"))
    assert rx.match("mart_daily_revenue") and rx.match("martXfoo") and not rx.match("mart")
    assert not rx.match("smart_x")


def test_revenue_invariant_across_marts(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_orders.parquet")
    enriched = staging.enriched_orders(raw)
    daily = marts.mart_daily_revenue(enriched).agg({"gross_revenue": "sum"}).first()[0]
    funnel = marts.mart_order_funnel(enriched).agg({"net_revenue": "sum"}).first()[0]
    top = marts.mart_top_products(enriched).agg({"total_revenue": "sum"}).first()[0]
    assert daily == funnel == top
    status_sum = marts.mart_order_funnel(enriched).selectExpr(
        "sum(placed + confirmed + shipped + delivered + cancelled)").first()[0]
    assert status_sum == enriched.count()


def test_incremental_equals_full_and_rerun_changes_nothing(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    inc = refresh.incremental_daily_revenue(spark, raw, database="inc_check")
    full = marts.mart_daily_revenue(staging.enriched_orders(raw))
    assert _rows(inc) == _rows(full)
    again = refresh.merge_daily_revenue(inc, raw, raw.limit(0))
    assert _rows(again) == _rows(full)


def test_order_state_merge_is_idempotent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    earlier, later = refresh.split_by_landing(raw)
    refresh.upsert_order_state(spark, earlier, database="state_check")
    merged = refresh.upsert_order_state(spark, later, database="state_check")
    full = orders.order_current_state(staging.stg_orders(raw))
    assert _rows(merged) == _rows(full)
    replayed = refresh.upsert_order_state(spark, later, database="state_check")
    assert _rows(replayed) == _rows(full)


def test_views_equal_the_models_and_show_new_rows(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    path = str(tmp_path / "raw_orders")
    raw.write.parquet(path)
    refresh.refresh_models(spark, path, database="views_check")
    for name, model in (("stg_orders", staging.stg_orders(raw)), ("int_orders_enriched", staging.enriched_orders(raw))):
        view = spark.table(name)
        assert view.columns == model.columns
        assert view.exceptAll(model).count() == 0 and model.exceptAll(view).count() == 0
    before = spark.table("stg_orders").count()
    raw.write.mode("append").parquet(path)
    assert spark.table("stg_orders").count() == 2 * before


def test_marts_are_stored_in_order_and_agree(spark, sf_small):
    from orderflow.plans import jobs

    manifest = {r["mart"]: r for r in jobs.export_marts(spark, sf_small).collect()}
    assert len(manifest) == 3 and len({r["revenue"] for r in manifest.values()}) == 1
    days = [(r["order_date"], r["gross_revenue"]) for r in spark.table("dashboards.mart_daily_revenue").collect()]
    assert len(days) == manifest["mart_daily_revenue"]["row_count"]
    assert days == sorted(days, reverse=True)


def test_landing_dates_hold_all_rows(spark, odd_dir):
    from orderflow.plans import jobs

    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    dates = jobs.partition_raw_orders(spark, odd_dir).collect()
    expected = raw.selectExpr("to_date(ingested_at) d").groupBy("d").count().collect()
    assert {(r["ingest_date"], r["rows"]) for r in dates} == {(r["d"], r["count"]) for r in expected}


def test_order_state_is_one_kept_table(spark, odd_dir):
    from orderflow.plans import jobs

    first = _rows(jobs.order_current_state(spark, odd_dir))
    tables = {t.name for t in spark.catalog.listTables("analytics")}
    assert _rows(jobs.order_current_state(spark, odd_dir)) == first
    assert {t.name for t in spark.catalog.listTables("analytics")} == tables


def test_steps_by_city_add_up(spark, odd_dir):
    from orderflow.plans import jobs

    whole = {(r["from_status"], r["to_status"]): r["steps"] for r in jobs.order_status_latency(spark, odd_dir).collect()}
    parts: dict = {}
    for r in jobs.order_status_latency_by_city(spark, odd_dir).collect():
        parts[r["from_status"], r["to_status"]] = parts.get((r["from_status"], r["to_status"]), 0) + r["steps"]
        assert r["p50_hours"] <= r["p90_hours"] <= r["p99_hours"] <= r["max_hours"]
    assert parts == whole


def test_publishing_waits_for_all_replicas():
    from orderflow.sources.sinks import publish_options

    options = publish_options("broker:9092", "raw_orders")
    assert options["kafka.acks"] == "all" and options["kafka.retries"] == "3"


def test_a_small_merge_leaves_other_buckets_alone(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    files = lambda: {r[0] for r in spark.table("bucket_check.order_state").select(F.input_file_name()).distinct().collect()}
    refresh.upsert_order_state(spark, raw, database="bucket_check")
    before = files()
    one = staging.stg_orders(raw).select("order_id").first()[0]
    late = raw.where(F.col("order_id") == one).limit(1).withColumn("event_ts", F.lit("2030-01-01").cast("timestamp"))
    late = late.withColumns({"status": F.lit("delivered"), "amount": F.lit(7).cast("decimal(10,2)")})
    merged = refresh.upsert_order_state(spark, late, database="bucket_check")
    assert _rows(merged) == _rows(orders.order_current_state(staging.stg_orders(raw.unionByName(late))))
    assert len(before - files()) == 1 and len(before) == 16


def test_a_large_bucket_is_written_by_several_tasks(spark):
    rows = spark.range(0, 1000, 1, 4).select("id", F.lit(0).alias("bucket"))
    replace_buckets(rows, "bucket_check", "one_bucket")
    stored = spark.table("bucket_check.one_bucket")
    assert stored.count() == 1000
    assert stored.select(F.input_file_name()).distinct().count() == 4
