"""Whom to write to: carts left behind, and one profile per person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import REVENUE_TYPE
from ledgerline.operators.orders import ORDER_FACTS_SQL, order_heads, order_sums
from ledgerline.operators.quality import email_key
from ledgerline.operators.running import with_overall_totals
from ledgerline.operators.traffic import url_key, url_key_sql
from ledgerline.session import require_checkpoint_root

# Steps of the checkout after which a cart counts as left behind, and their pages.
CART_STEPS = [("cart", ["/cart"]), ("shipping", ["/shipping"]), ("billing", ["/billing", "/billing-2"])]


def abandoned_carts(pageviews: DataFrame, sessions: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Customers with an e-mail whose latest cart was left and who haven't ordered since.

    Page views shrink to one row per visit before any join, so a crawler's visit
    costs no more than another. ``last_step`` is the furthest step that the visit
    reached, in whatever order its pages were seen.
    """
    page = url_key("pageview_url")
    step = F.coalesce(*[F.when(page.isin(pages), i) for i, (_, pages) in enumerate(CART_STEPS)])
    reached = pageviews.select("website_session_id", step.alias("step")).where("step IS NOT NULL") \
        .groupBy("website_session_id").agg(F.max("step").alias("step"))
    placed = orders.where(F.col("order_id").isNotNull())
    left = reached.join(placed.select("website_session_id"), "website_session_id", "left_anti")
    latest = sessions.select("website_session_id", "created_at", "user_id").where(F.col("user_id").isNotNull()) \
        .join(left, "website_session_id").groupBy("user_id").agg(F.max(F.struct("created_at", "website_session_id", "step")).alias("visit"))
    ordered = placed.groupBy("user_id").agg(F.max("created_at").alias("ordered_at"))
    reachable = users.where(email_key(F.col("email")) != "").select("user_id", "email").distinct()
    return latest.join(reachable, "user_id").join(ordered, "user_id", "left") \
        .where(F.col("ordered_at").isNull() | (F.col("ordered_at") < F.col("visit.created_at"))) \
        .select("user_id", "email", "visit.website_session_id", F.col("visit.created_at").alias("visited_at"),
                F.element_at(F.array(*[F.lit(name) for name, _ in CART_STEPS]), F.col("visit.step") + 1).alias("last_step"))


def account_owners(users: DataFrame) -> DataFrame:
    """(user_id, person_id): accounts with the same e-mail belong to the person named by the smallest id.

    Case and surrounding white space of an e-mail don't matter. An account
    without one is a person of its own.
    """
    accounts = users.select("user_id", F.nullif(email_key(F.col("email")), F.lit("")).alias("email_key")).distinct()
    known = accounts.where("email_key IS NOT NULL")
    persons = known.groupBy("email_key").agg(F.min("user_id").alias("person_id"))
    return known.join(persons, "email_key").select("user_id", "person_id").unionByName(
        accounts.where("email_key IS NULL").select("user_id", F.col("user_id").alias("person_id")))


def with_fifths(df: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """``df`` with a score from 1 to 5 for each of ``measures``, whole numbers that are never NULL.

    A score is 1 plus the whole part of 5 times the share of rows with a smaller
    value, so equal values score equally. Values are counted, and the counts
    totalled in order; that gives the at most four values at which a measure's
    scores rise. ``df`` should be stored, as it is read twice.
    """
    rows = df.count()
    named = F.explode(F.array(*[F.struct(F.lit(i).alias("measure"), value.cast("bigint").alias("value")) for i, value in enumerate(measures.values())]))
    counts = df.select(named.alias("m")).groupBy("m.measure", "m.value").agg(F.count("*").alias("n"))
    # Every measure has a value for each row, so those of earlier measures add a multiple of the rows.
    upto = (F.col("total") - F.col("measure") * rows) * 5
    below = upto - F.col("n") * 5
    fifths = F.filter(F.sequence(F.lit(1), F.lit(4)), lambda k: (k * rows <= upto) & (k * rows > below))
    cuts = with_overall_totals(counts, ["measure", "value"], {"total": F.col("n")}) \
        .select("measure", "value", F.size(fifths).alias("rise")).where("rise > 0").collect()
    scores = {}
    for i, (name, value) in enumerate(measures.items()):
        scores[name] = sum((F.when(value > cut.value, cut.rise).otherwise(0) for cut in cuts if cut.measure == i), F.lit(1)).cast("int")
    return df.withColumns(scores)


def customer_profiles(users: DataFrame, sessions: DataFrame, orders: DataFrame, stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per person, second accounts merged: first source, visits, orders, profit and scores.

    Visits and orders are totalled per account first, so only one row per account
    meets its owner. The scores compare the latest order, the number of orders
    and the profit with those of all persons.
    """
    visited = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").alias("visits"), F.min(F.struct("created_at", "website_session_id", "utm_source")).alias("first"))
    amounts = [F.coalesce(c, F.lit(0)) for c in ("revenue_usd", "cost_usd", "refunds_usd")]
    earned = order_heads(orders).where(F.col("user_id").isNotNull()).join(order_sums(stg_items, refunds), "order_id", "left") \
        .groupBy("user_id").agg(F.count("*").alias("orders"), F.sum(amounts[0] - amounts[1] - amounts[2]).alias("net_usd"), F.max("created_at").alias("last_order_at"))
    require_checkpoint_root(users.sparkSession)
    persons = account_owners(users).join(visited, "user_id", "left").join(earned, "user_id", "left").groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.min("first")["utm_source"].alias("first_source"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(F.sum("net_usd"), F.lit(0)).cast(REVENUE_TYPE).alias("net_usd"),
        F.max("last_order_at").alias("last_order_at")).checkpoint()
    never = F.lit(-(1 << 63)).cast("bigint")
    return with_fifths(persons, {
        "recency_score": F.coalesce(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("last_order_at")), never),
        "frequency_score": F.col("orders"),
        "value_score": (F.col("net_usd") * 100).cast("bigint")})


ABANDONED_CARTS_SQL = f"""
WITH o AS (SELECT * FROM store_orders WHERE order_id IS NOT NULL),
p AS (SELECT website_session_id, {url_key_sql('pageview_url')} AS page FROM website_pageviews),
v AS (SELECT s.user_id, s.website_session_id, s.created_at AS visited_at,
             MAX(CASE page WHEN '/cart' THEN 1 WHEN '/shipping' THEN 2 ELSE 3 END) AS step
      FROM p JOIN website_sessions s USING (website_session_id)
      WHERE page IN ('/cart', '/shipping', '/billing', '/billing-2') AND s.website_session_id NOT IN (SELECT website_session_id FROM o)
      GROUP BY s.user_id, s.website_session_id, s.created_at QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY s.created_at DESC, s.website_session_id DESC) = 1)
SELECT v.user_id, u.email, v.website_session_id, v.visited_at, ['cart', 'shipping', 'billing'][step] AS last_step
FROM v JOIN (SELECT DISTINCT user_id, email FROM users WHERE regexp_matches(email, '\\S')) u USING (user_id)
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = v.user_id AND o.created_at >= v.visited_at)
"""

CUSTOMER_PROFILES_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS e FROM users),
m AS (SELECT user_id, MIN(user_id) OVER (PARTITION BY COALESCE(e, 'id ' || user_id)) AS person_id FROM a),
v AS (SELECT person_id, COUNT(*) AS visits, arg_min(COALESCE(utm_source, ''), (s.created_at, website_session_id)) AS source
      FROM m JOIN website_sessions s USING (user_id) GROUP BY person_id),
o AS (SELECT person_id, COUNT(*) AS orders, SUM(net_usd) AS net, MAX(created_at) AS last FROM m JOIN ({ORDER_FACTS_SQL}) f USING (user_id) GROUP BY person_id),
p AS (SELECT person_id, COUNT(*) AS accounts, COALESCE(ANY_VALUE(visits), 0) AS visits, NULLIF(ANY_VALUE(source), '') AS first_source,
             COALESCE(ANY_VALUE(orders), 0) AS orders, COALESCE(ANY_VALUE(net), 0) AS net_usd, ANY_VALUE(last) AS last_order_at
      FROM m LEFT JOIN v USING (person_id) LEFT JOIN o USING (person_id) GROUP BY person_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_at NULLS FIRST) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY net_usd) - 1) // COUNT(*) OVER () AS value_score
FROM p
"""
