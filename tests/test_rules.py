"""Row-level rules, odd inputs, and the queries whose results are estimates."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerline.functions.expressions import cast_money, decode_flag
from ledgerline.operators import scoring, staff
from ledgerline.plans import analytics_jobs
from ledgerline.sources.raw import RawLayer


def test_money_rounds_half_cents_away_from_zero(spark):
    df = spark.createDataFrame([(4.995,), (-4.995,), (0.125,), (None,)], "p double")
    got = [r[0] for r in df.select(cast_money("p")).collect()]
    assert [str(v) if v is not None else None for v in got] == ["5.00", "-5.00", "0.13", None]


def test_flag_decodes_only_zero_and_one(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f bigint")
    assert [r[0] for r in df.select(decode_flag("f")).collect()] == [True, False, None, None]


def test_reporting_chain_loops_missing_ids_and_depth(spark):
    # made up for the test: a 40-level chain, a two-person loop, a dangling manager id
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 41)] + [(50, 51), (51, 50), (60, 99)]
    df = spark.createDataFrame(rows, "employee_id bigint, manager_id bigint")
    got = {r.employee_id: (r.top_manager_id, r.depth, r.direct_reports)
           for r in staff.employee_reporting_chain(df).collect()}
    assert got[1] == (1, 0, 1)
    assert got[40] == (1, 39, 0)
    assert got[50] == (None, None, 1) and got[51] == (None, None, 1)
    assert got[60] == (None, None, 0)


def _duck(raw_dir, sql):
    con = duckdb.connect()
    for name in ("website_sessions", "website_pageviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(raw_dir, name + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_heavy_sessions_match_brute_force_counts(spark, sf001):
    got = analytics_jobs.heavy_sessions(spark, sf001).collect()
    counts = _duck(sf001, "SELECT website_session_id, COUNT(DISTINCT website_pageview_id) "
                          "FROM website_pageviews GROUP BY 1 ORDER BY 2 DESC")
    assert [r.pageviews for r in got] == [c for _, c in counts[:10]]
    exact = dict(counts)
    assert all(exact[r.website_session_id] == r.pageviews for r in got)


def test_visitor_estimates_within_tolerance(spark, sf001):
    got = {r.month: r for r in analytics_jobs.approx_monthly_visitors(spark, sf001).collect()}
    exact = _duck(sf001, "SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(*), "
                         "COUNT(DISTINCT user_id) FROM website_sessions GROUP BY 1")
    assert len(got) == len(exact)
    for month, sessions, visitors in exact:
        row = got[month]
        assert row.sessions == sessions
        limit = 0.05 * visitors if visitors >= 1000 else 50
        assert abs(row.visitors_est - visitors) <= limit


def test_conversion_score_ranks_held_out_visits(spark, sf001):
    scores = analytics_jobs.session_conversion_model(spark, sf001)
    raw = RawLayer(spark, sf001)
    labels = scoring.visit_features(raw.sessions, raw.pageviews, raw.orders) \
        .select("website_session_id", "label", "held_out")
    joined = scores.join(labels, "website_session_id")
    assert scores.count() == raw.sessions.select("website_session_id").distinct().count()
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label") \
        .evaluate(joined.where("held_out"))
    assert auc >= 0.60
    assert Counter(r.held_out for r in labels.collect())[True] > 0


def test_command_line_lists_every_job():
    from ledgerline.__main__ import available_jobs

    registry = available_jobs()
    for name in ("monthly_sales_summary", "check_suite", "replicate_schema",
                 "streaming_monthly_sales", "session_conversion_model", "product_margin"):
        assert name in registry
    assert "staged_views" not in registry and "raw_tables" not in registry
