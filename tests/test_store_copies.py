"""Clean and de-identified copies of the store, on the odd tables."""

import os
from collections import Counter

from ledgerline.operators.curation import with_outcomes
from ledgerline.plans import store_copies
from ledgerline.plans.replication import fresh_target
from ledgerline.sources.raw import STORE_TABLES, RawLayer
from tests.helpers import duck_connect, duck_rows, spark_rows


def test_first_fault_counts(spark):
    rows = [(None, 9), (1, 1), (1, 1), (2, 1), (2, None), (3, None), (4, 7), (5, None), (5, None)]
    known = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    found = with_outcomes(spark.createDataFrame(rows, "k long, ref long"), "k", [("ref", known)]).collect()
    assert Counter(map(tuple, found)) == Counter([(None, 9, "null_key"), (1, 1, "sound"), (1, 1, "sound"), (2, 1, "conflict"), (2, None, "conflict"),
                                                  (3, None, "broken_link"), (4, 7, "broken_link"), (5, None, "broken_link"), (5, None, "broken_link")])


def test_clean_tables_match_one_another(spark, data_root):
    raw_dir, target = os.path.join(data_root, "odd"), fresh_target(spark, "t_curated")
    counts = {(r.table_name, r.outcome): r.row_count for r in store_copies.curate_store(spark, raw_dir, target).collect()}
    orders, lines, refunds = (target.read(t) for t in ("store_orders", "order_items", "order_item_refunds"))
    assert orders.count() == orders.select("order_id").distinct().count() == counts["store_orders", "kept"]
    assert lines.join(orders, "order_id", "left_anti").count() == 0
    assert refunds.join(lines, "order_item_id", "left_anti").count() == 0 and refunds.join(orders, "order_id", "left_anti").count() == 0
    for table in ("store_orders", "order_items", "order_item_refunds"):
        aside = {r.outcome: r["count"] for r in target.read(f"quarantine_{table}").groupBy("outcome").count().collect()}
        assert aside == {o: n for (t, o), n in counts.items() if t == table and o not in ("kept", "repeat")}


def test_no_personal_data_is_copied(spark, data_root):
    raw_dir = os.path.join(data_root, "odd")
    target, again = fresh_target(spark, "t_private"), fresh_target(spark, "t_private")
    found = store_copies.deidentified_copy(spark, raw_dir, target, "made up for the test")
    counts = Counter(row[1:] for row in spark_rows(found))
    assert counts == Counter(duck_rows(duck_connect(raw_dir), store_copies.DEIDENTIFIED_COUNTS_SQL))
    for table in STORE_TABLES:
        copy, raw = target.read(table), RawLayer(spark, raw_dir).table(table)
        assert not {"user_id", "first_name", "last_name", "email"} & set(copy.columns)
        assert copy.count() == raw.count()
    assert target.read("website_pageviews").where("pageview_url LIKE '%?%'").count() == 0
    assert target.read("website_sessions").where("http_referer LIKE '%?%'").count() == 0
    keys = {row.user_key for row in found.collect()}
    assert {row.user_key for row in store_copies.deidentified_copy(spark, raw_dir, again, "made up for the test").collect()} == keys
    assert not {row.user_key for row in store_copies.deidentified_copy(spark, raw_dir, again).collect()} & keys
