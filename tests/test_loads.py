"""Loads, replication and model publishing: failure paths and reruns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs, load_jobs, models, replication
from ledgerline.sources.catalog import discover_tables, register_parquet_table
from ledgerline.sources.sinks import JdbcTarget, ParquetTarget


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_keeps_old_target_when_source_fails(spark):
    target = replication.fresh_target(spark, "t_replace")
    target.replace(spark.range(5).withColumnRenamed("id", "x"), "t")
    failing = spark.range(3).select(F.raise_error(F.lit("source unreadable")).alias("y"))
    with pytest.raises(Exception):
        target.replace(failing, "t")
    assert _rows(target.read("t")) == [(i,) for i in range(5)]


def test_replace_takes_source_schema_and_repeats(spark):
    target = replication.fresh_target(spark, "t_replace")
    target.replace(spark.createDataFrame([("a", 1)], "s string, n int"), "t")
    source = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    assert target.replace(source, "t") == 3
    assert target.read("t").columns == ["k"]
    assert _rows(target.read("t").fillna(-1)) == [(-1,), (1,), (1,)]


def test_truncate_keeps_target_schema_and_validates_first(spark):
    target = replication.fresh_target(spark, "t_trunc")
    target.truncate_load(spark.createDataFrame([(1, "a", 1.5)], "id bigint, name string, v double"),
                         "t")
    reloaded = spark.createDataFrame([("b", 2), ("b", 2)], "name string, id bigint")
    assert target.truncate_load(reloaded, "t") == 2
    out = target.read("t")
    assert out.columns == ["id", "name", "v"]
    assert _rows(out) == [(2, "b", None), (2, "b", None)]
    extra = spark.createDataFrame([(3, "c", "x")], "id bigint, name string, other string")
    with pytest.raises(ValueError):
        target.truncate_load(extra, "t")
    assert _rows(target.read("t")) == [(2, "b", None), (2, "b", None)]


def _source_with_broken_table(spark, sf0001, scratch):
    namespace = replication.register_raw_namespace(spark, sf0001, ["products", "employees"])
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    # made up for the test: a file that claims to be Parquet but is not
    with open(os.path.join(broken, "part-0.parquet"), "w") as handle:
        handle.write("not parquet")
    spark.sql(f"CREATE TABLE {namespace}.zz_broken (x BIGINT) USING parquet LOCATION '{broken}'")
    return namespace


def test_isolated_replication_records_failures_and_continues(spark, sf0001, scratch):
    namespace = _source_with_broken_table(spark, sf0001, scratch)
    report = replication.replicate_isolated(spark, namespace, "wh", "s1",
                                            os.path.join(scratch, "wh"), strict=False)
    by_table = {r.table_name: r for r in report.collect()}
    assert by_table["zz_broken"].status == "failed" and by_table["zz_broken"].error
    assert by_table["products"].status == "loaded" and by_table["products"].row_count == 15
    assert by_table["employees"].target == "WH.S1.EMPLOYEES"
    summary = replication.load_summary(report).collect()[0]
    assert (summary.succeeded, summary.total, summary.failed, summary.all_loaded) == (2, 3, 1, False)
    with pytest.raises(replication.ReplicationFailed):
        replication.replicate_isolated(spark, namespace, "wh", "s1", os.path.join(scratch, "wh"))


def test_schema_replication_stops_at_first_failure(spark, sf0001, scratch):
    namespace = _source_with_broken_table(spark, sf0001, scratch)
    target = replication.fresh_target(spark, "t_schema")
    with pytest.raises(Exception):
        replication.replicate_schema(spark, namespace, target)
    assert target.exists("employees") and target.exists("products")
    report = replication.reconcile_row_counts(spark, namespace,
                                              replication.fresh_target(spark, "t_schema"))
    rows = {r.table_name: r for r in report.collect()}
    assert rows["zz_broken"].reported_rows is None and rows["zz_broken"].matches is False
    assert rows["products"].matches is True


def test_discovery_leaves_out_views(spark, sf0001):
    namespace = replication.register_raw_namespace(spark, sf0001, ["products", "users"])
    models.publish_staging_view(spark, namespace, namespace, "stg_products")
    spark.range(1).createOrReplaceTempView("a_temp_view")
    assert discover_tables(spark, namespace) == ["products", "users"]
    assert discover_tables(spark, replication.fresh_namespace_name("none")) == []


def test_view_follows_raw_table_and_mart_table_does_not(spark, sf0001, scratch):
    raw_ns = replication.register_raw_namespace(spark, sf0001,
                                                ["store_orders", "order_items", "products"])
    target = replication.fresh_target(spark, "t_models")
    models.build_models(spark, raw_ns, target)
    mart_before = _rows(target.read(models.MART))
    # replace the raw products with a two-row copy; the view shows it at once
    copy = os.path.join(scratch, "products_copy")
    spark.read.parquet(os.path.join(sf0001, "products.parquet")).where("product_id <= 2") \
        .write.parquet(copy)
    register_parquet_table(spark, raw_ns, "products", copy)
    assert target.read("stg_products").count() == 2
    assert _rows(target.read(models.MART)) == mart_before


def test_full_refresh_reruns_to_equal_results(spark, sf0001):
    raw_ns = replication.register_raw_namespace(spark, sf0001,
                                                ["store_orders", "order_items", "products"])
    read = replication.catalog_reader(spark, raw_ns)
    copy, built = replication.fresh_target(spark, "t_copy"), replication.fresh_target(spark, "t_m")
    first = _rows(models.full_refresh(spark, read, copy, built))
    mart = _rows(built.read(models.MART))
    second = _rows(models.full_refresh(spark, read, copy, built))
    assert first == second and len(first) == 14
    assert _rows(built.read(models.MART)) == mart


def test_build_marts_layer_alone_uses_existing_views(spark, sf0001):
    report = load_jobs.build_models(spark, sf0001, "marts").collect()
    assert [(r.model, r.kind) for r in report] == [("monthly_sales_summary", "table")]


def test_jdbc_names_are_quoted(spark):
    target = JdbcTarget(spark, "jdbc:none", schema="Raw data")
    assert target.name('odd "name"') == '"Raw data"."odd ""name"""'
    assert JdbcTarget(spark, "jdbc:none", quote="`").name("Orders") == "`Orders`"


def test_unreachable_database_is_no_missing_table(spark):
    with pytest.raises(Exception):
        JdbcTarget(spark, "jdbc:none").truncate_load(spark.range(3), "t")


def test_replication_to_folders(spark, sf0001, scratch):
    namespace = replication.register_raw_namespace(spark, sf0001, ["products", "employees"])
    target = ParquetTarget(spark, scratch)
    want = [("employees", 20), ("products", 15)]
    assert _rows(replication.replicate_schema(spark, namespace, target)) == want
    assert _rows(replication.replicate_schema(spark, namespace, target)) == want
    assert target.exists("products") and not target.exists("orders")
    report = replication.replicate_isolated(spark, namespace, "wh", "s1", scratch, target=target)
    assert {r.status for r in report.collect()} == {"loaded"}
    assert target.read("PRODUCTS").columns[0] == "PRODUCT_ID"


def test_bad_schema_stops_a_load_before_the_first_write(spark, sf0001):
    target = replication.fresh_target(spark, "t_manifest")

    def read(table):
        source = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        return source.drop("product_name") if table == "products" else source

    with pytest.raises(ValueError, match="product_name"):
        replication.replicate_manifest(spark, read, target)
    assert not target.exists("store_orders") and not target.exists("order_items")


def test_mart_table_holds_the_last_run(spark, sf0001, sf001):
    first = jobs.monthly_sales_summary(spark, sf001).count()
    second = _rows(jobs.monthly_sales_summary(spark, sf0001))
    assert first != len(second)
    assert _rows(spark.table("marts.monthly_sales_summary")) == second


def test_manifest_rerun_replaces_targets_whatever_their_schema(spark, sf0001):
    raw_ns = replication.register_raw_namespace(spark, sf0001,
                                                ["store_orders", "order_items", "products"])
    read = replication.catalog_reader(spark, raw_ns)
    target = replication.fresh_target(spark, "t_manifest")
    target.replace(spark.range(3).withColumnRenamed("id", "unrelated"), "products")
    first = _rows(replication.replicate_manifest(spark, read, target))
    second = _rows(replication.replicate_manifest(spark, read, target))
    assert first == second == [("order_items", 109), ("products", 15), ("store_orders", 90)]
    assert target.read("store_orders").columns == replication.MANIFEST[0][1]
    assert target.read("products").columns == replication.MANIFEST[2][1]


def test_named_reads_resolve_sources_and_models(spark, sf0001):
    assert load_jobs.scan_named(spark, sf0001, "raw", "products").count() == 15
    assert load_jobs.scan_named(spark, sf0001, "staging", "stg_products").count() == 14
    assert load_jobs.scan_named(spark, sf0001, "marts", "monthly_sales_summary").count() > 0
    with pytest.raises(KeyError):
        load_jobs.scan_named(spark, sf0001, "raw", "no_such_table")
    with pytest.raises(KeyError):
        load_jobs.scan_named(spark, sf0001, "nowhere", "products")


def test_replace_with_same_layout_moves_readers_to_new_rows(spark):
    target = replication.fresh_target(spark, "t_same_layout")
    target.replace(spark.range(5), "t")
    before = target.read("t")
    assert target.replace(spark.range(100, 107), "t") == 7
    assert _rows(target.read("t")) == [(i,) for i in range(100, 107)]
    # a reader resolved before the swap keeps its consistent snapshot of the old version
    assert before.count() == 5
