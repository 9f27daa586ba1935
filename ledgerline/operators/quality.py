"""Data checks and reconciliation reports.

Checks never change data: each returns a small report DataFrame with one row
per check. They are written to share scans: all not-null checks of one table
run as a single aggregate over it, and every uniqueness or duplicate count
is a two-level aggregate (partial counts per key on the map side, then a
global sum), so a key that holds a third of all rows costs no more than any
other key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.functions.expressions import REVENUE_TYPE, cast_money, month_start
from ledgerline.sources.catalog import quote

SECONDS_PER_DAY = 86400


def _status(failures: F.Column) -> F.Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in each column, from one aggregate over the table.

    Returns ``(table_name, column_name, failures, status)``, one row per
    column. An unknown column is an error.
    """
    columns = list(df.columns) if columns is None else list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: no such columns {missing}")
    counts = df.agg(*[
        F.count_if(F.col(quote(c)).isNull()).cast("bigint").alias(f"c{i}")
        for i, c in enumerate(columns)
    ])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("failures"))
        for i, c in enumerate(columns)
    ])
    return counts.select(F.inline(pairs)).select(
        F.lit(table).alias("table_name"), "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        _status(F.col("failures")).alias("status"))


def check_not_null(tables: dict[str, DataFrame],
                   pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Not-null checks for ``(table, column)`` pairs; default every column of every table."""
    if pairs is None:
        wanted = {t: list(df.columns) for t, df in tables.items()}
    else:
        wanted: dict[str, list[str]] = {}
        for t, c in pairs:
            wanted.setdefault(t, []).append(c)
    return _union([null_counts(tables[t], t, cols) for t, cols in wanted.items()])


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """``(failures, rows_involved)``: non-NULL values found in two or more rows."""
    per_value = df.where(F.col(quote(column)).isNotNull()) \
        .groupBy(F.col(quote(column))).agg(F.count(F.lit(1)).alias("n"))
    return per_value.where(F.col("n") > 1).agg(
        F.count(F.lit(1)).cast("bigint").alias("failures"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_involved"))


def check_unique(tables: dict[str, DataFrame],
                 pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Uniqueness checks; default the first column of each table."""
    if pairs is None:
        pairs = [(t, df.columns[0]) for t, df in tables.items()]
    frames = []
    for t, c in pairs:
        if c not in tables[t].columns:
            raise ValueError(f"{t}: no such column {c!r}")
        frames.append(repeated_values(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            "failures", "rows_involved", _status(F.col("failures")).alias("status")))
    return _union(frames)


# The checks declared on the staging views and the mart.
DECLARED_CHECKS = [
    ("staging", "stg_orders", "order_id", "not_null"),
    ("staging", "stg_orders", "order_id", "unique"),
    ("staging", "stg_order_items", "order_item_id", "not_null"),
    ("staging", "stg_order_items", "order_item_id", "unique"),
    ("staging", "stg_order_items", "order_id", "not_null"),
    ("staging", "stg_order_items", "product_id", "not_null"),
    ("staging", "stg_products", "product_id", "not_null"),
    ("staging", "stg_products", "product_id", "unique"),
    ("staging", "stg_products", "product_name", "not_null"),
    ("marts", "monthly_sales_summary", "product_name", "not_null"),
    ("marts", "monthly_sales_summary", "month", "not_null"),
    ("marts", "monthly_sales_summary", "revenue_usd", "not_null"),
    ("marts", "monthly_sales_summary", "order_count", "not_null"),
    ("marts", "monthly_sales_summary", "avg_order_value_usd", "not_null"),
]


def check_suite(models: dict[str, DataFrame], layer: str = "all") -> DataFrame:
    """Run the declared checks on the published models (or one layer's).

    ``models`` maps model name to its DataFrame. Output:
    ``(model, column_name, check_name, failures, status)``; a failing check
    is reported, never raised.
    """
    if layer not in ("all", "staging", "marts"):
        raise ValueError(f"unknown layer {layer!r}")
    chosen = [c for c in DECLARED_CHECKS if layer in ("all", c[0])]
    frames = []
    not_null: dict[str, list[str]] = {}
    for _, model, column, check in chosen:
        if check == "not_null":
            not_null.setdefault(model, []).append(column)
    for model, columns in not_null.items():
        frames.append(null_counts(models[model], model, columns).select(
            F.col("table_name").alias("model"), "column_name",
            F.lit("not_null").alias("check_name"), "failures", "status"))
    for _, model, column, check in chosen:
        if check == "unique":
            frames.append(repeated_values(models[model], column).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                F.lit("unique").alias("check_name"), "failures",
                _status(F.col("failures")).alias("status")))
    return _union(frames)


def source_freshness(tables: dict[str, DataFrame], as_of: str,
                     warn_days: int = 7, error_days: int = 30,
                     column: str = "created_at") -> DataFrame:
    """Age of each table's newest ``created_at`` against ``as_of``, graded.

    ``error`` beyond ``error_days`` or with no timestamp at all, ``warn``
    beyond ``warn_days``, else ``pass``; the limits themselves are inside.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    frames = []
    for name, df in tables.items():
        newest = df.agg(F.max(F.col(column).cast("timestamp_ntz")).alias("max_loaded_at"))
        micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), as_of_col)
        frames.append(newest.select(
            F.lit(name).alias("table_name"), "max_loaded_at",
            F.timestamp_diff("SECOND", F.col("max_loaded_at"), as_of_col)
            .cast("bigint").alias("age_seconds"),
            F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
            .when(micros > F.lit(error_days * SECONDS_PER_DAY * 1_000_000), F.lit("error"))
            .when(micros > F.lit(warn_days * SECONDS_PER_DAY * 1_000_000), F.lit("warn"))
            .otherwise(F.lit("pass")).alias("status")))
    return _union(frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table; every row counts."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()])


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, rows after collapsing exact repeats, and the difference.

    Grouping by every column treats NULL as equal to NULL and compares
    strings byte for byte. The per-row counts are combined map-side first.
    """
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(quote(c)) for c in df.columns]) \
            .agg(F.count(F.lit(1)).alias("n"))
        frames.append(groups.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows",
                 (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    return _union(frames)


def restated_orders(orders: DataFrame) -> DataFrame:
    """Order ids that occur with two or more distinct versions of the row."""
    versions = orders.where(F.col("order_id").isNotNull()).distinct()
    return versions.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
    ).where(F.col("versions") > 1)


# Foreign-key links of the store tables: child table, column -> parent table, column.
STORE_LINKS = [
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("store_orders", "primary_product_id", "products", "product_id"),
    ("store_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
]


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame,
                  parent_col: str) -> DataFrame:
    """``(orphans, null_refs)`` for one link.

    The child is first reduced to one row per referenced value with its row
    count (combined map-side), so a value held by many rows, such as one
    crawler's visit, travels through the join once.
    """
    per_value = child.groupBy(F.col(quote(child_col)).alias("ref")) \
        .agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(quote(parent_col)).alias("ref")).where(F.col("ref").isNotNull())
    missing = per_value.where(F.col("ref").isNotNull()).join(keys, "ref", "left_anti") \
        .select(F.col("n").alias("orphan_n"), F.lit(0).cast("bigint").alias("null_n"))
    nulls = per_value.where(F.col("ref").isNull()) \
        .select(F.lit(0).cast("bigint").alias("orphan_n"), F.col("n").alias("null_n"))
    return missing.unionByName(nulls).agg(
        F.coalesce(F.sum("orphan_n"), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.sum("null_n"), F.lit(0)).cast("bigint").alias("null_refs"))


def orphan_references(tables: dict[str, DataFrame], links=None) -> DataFrame:
    """Rows whose reference finds no parent row, per foreign-key link."""
    frames = []
    for child_t, child_c, parent_t, parent_c in (links or STORE_LINKS):
        frames.append(orphan_counts(tables[child_t], child_c, tables[parent_t], parent_c)
                      .select(F.lit(f"{child_t}.{child_c}").alias("child"),
                              F.lit(f"{parent_t}.{parent_c}").alias("parent"),
                              "orphans", "null_refs"))
    return _union(frames)


def email_key(c: F.Column) -> F.Column:
    """E-mail with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """E-mail keys held by two or more distinct accounts."""
    keyed = users.select(email_key(F.col("email")).alias("email_key"), "user_id", "created_at") \
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    return keyed.groupBy("email_key").agg(
        F.count_distinct("user_id").cast("bigint").alias("accounts"),
        F.min("user_id").alias("first_user_id"),
        F.min(F.col("created_at").cast("timestamp_ntz")).alias("first_created_at"),
    ).where(F.col("accounts") >= 2)


# Column types the staging casts accept, per manifest table: "integer",
# "timestamp", "numeric" or "string".
MANIFEST_TYPES = {
    "store_orders": [("order_id", "integer"), ("created_at", "timestamp"),
                     ("website_session_id", "integer"), ("user_id", "integer"),
                     ("primary_product_id", "integer"), ("items_purchased", "integer"),
                     ("price_usd", "numeric"), ("cogs_usd", "numeric")],
    "order_items": [("order_item_id", "integer"), ("created_at", "timestamp"),
                    ("order_id", "integer"), ("product_id", "integer"),
                    ("is_primary_item", "integer"), ("price_usd", "numeric"),
                    ("cogs_usd", "numeric")],
    "products": [("product_id", "integer"), ("created_at", "timestamp"),
                 ("product_name", "string"), ("description", "string")],
}

_ACCEPTED = {
    "integer": {"tinyint", "smallint", "int", "bigint"},
    "timestamp": {"timestamp", "timestamp_ntz"},
    "numeric": {"tinyint", "smallint", "int", "bigint", "float", "double"},
    "string": {"string"},
}


def _accepts(expected: str, actual: str) -> bool:
    if expected == "numeric" and actual.startswith("decimal"):
        return True
    if expected == "string" and (actual.startswith("varchar") or actual.startswith("char")):
        return True
    return actual in _ACCEPTED[expected]


def schema_conformance(spark: SparkSession, tables: dict[str, DataFrame],
                       expected: dict | None = None) -> DataFrame:
    """Expected columns and types of each manifest table against the actual schema.

    Works from schemas alone (no rows are read), so it is cheap enough to run
    before every load.
    """
    expected = expected or MANIFEST_TYPES
    rows = []
    for table, columns in expected.items():
        actual = {f.name: f.dataType.simpleString() for f in tables[table].schema.fields}
        names = {c for c, _ in columns}
        for column, kind in columns:
            got = actual.get(column)
            rows.append((table, column, kind, got, got is not None and _accepts(kind, got)))
        for column, got in actual.items():
            if column not in names:
                rows.append((table, column, None, got, False))
    schema = StructType([
        StructField("table_name", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("expected_type", StringType(), True),
        StructField("actual_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def require_conformance(report: DataFrame) -> None:
    """Raise if a required column is missing or has a type staging cannot cast."""
    bad = report.where(F.col("expected_type").isNotNull() & ~F.col("ok")).collect()
    if bad:
        raise ValueError("schema check failed: " + ", ".join(
            f"{r.table_name}.{r.column_name} ({r.actual_type})" for r in bad))


def invalid_order_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines with each reason staging drops them or a rule they break.

    Existence of the referenced order and product is decided by left joins
    against the distinct parent keys, which Spark broadcasts for the small
    catalogue and shuffles for orders.
    """
    order_keys = orders.select(F.col("order_id").alias("_oid")).where(
        F.col("_oid").isNotNull()).distinct().withColumn("_order_found", F.lit(True))
    product_keys = products.select(F.col("product_id").alias("_pid")).where(
        F.col("_pid").isNotNull()).distinct().withColumn("_product_found", F.lit(True))
    lines = items.select("order_item_id", "order_id", "product_id", "is_primary_item",
                         "price_usd")
    joined = lines.join(order_keys, lines["order_id"] == order_keys["_oid"], "left") \
        .join(product_keys, lines["product_id"] == product_keys["_pid"], "left")
    reasons = F.array(
        F.when(F.col("order_item_id").isNull(), F.lit("null_line_id")),
        F.when(F.col("order_id").isNull(), F.lit("null_order")),
        F.when(F.col("order_id").isNotNull() & F.col("_order_found").isNull(),
               F.lit("unknown_order")),
        F.when(F.col("product_id").isNull(), F.lit("null_product")),
        F.when(F.col("product_id").isNotNull() & F.col("_product_found").isNull(),
               F.lit("unknown_product")),
        F.when(~F.coalesce(F.col("is_primary_item").isin(0, 1), F.lit(False)),
               F.lit("bad_flag")),
        F.when(F.col("price_usd").isNull(), F.lit("null_price")),
    )
    return joined.select("order_item_id", "order_id", "product_id",
                         F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


def raw_mart_groups(items_raw: DataFrame, orders_raw: DataFrame,
                    products_raw: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (product_name, month) straight from raw rows."""
    lines = items_raw.select("order_id", "product_id", cast_money("price_usd").alias("price"))
    orders = orders_raw.select("order_id", month_start("created_at").alias("month"))
    products = products_raw.select("product_id", "product_name")
    joined = lines.join(orders, "order_id", "inner").join(products, "product_id", "inner")
    return joined.groupBy("product_name", "month").agg(
        F.sum("price").cast(REVENUE_TYPE).alias("source_revenue_usd"),
        F.count_distinct("order_id").cast("bigint").alias("source_order_count"))


def reconcile_mart(mart: DataFrame, items_raw: DataFrame, orders_raw: DataFrame,
                   products_raw: DataFrame) -> DataFrame:
    """Every mart group against an independent recomputation from the raw tables.

    Full outer join on ``(product_name, month)`` with NULL equal to NULL.
    """
    source = raw_mart_groups(items_raw, orders_raw, products_raw).alias("s")
    m = mart.select("product_name", "month", "revenue_usd", "order_count").alias("m")
    cond = (F.col("m.product_name").eqNullSafe(F.col("s.product_name"))
            & F.col("m.month").eqNullSafe(F.col("s.month")))
    joined = m.join(source, cond, "full_outer")
    in_mart = F.col("m.order_count").isNotNull()
    in_source = F.col("s.source_order_count").isNotNull()
    return joined.select(
        F.when(in_mart, F.col("m.product_name")).otherwise(F.col("s.product_name"))
        .alias("product_name"),
        F.when(in_mart, F.col("m.month")).otherwise(F.col("s.month")).alias("month"),
        F.col("m.revenue_usd").alias("mart_revenue_usd"),
        F.col("s.source_revenue_usd"),
        F.col("m.order_count").alias("mart_order_count"),
        F.col("s.source_order_count"),
        (in_mart & in_source
         & F.col("m.revenue_usd").eqNullSafe(F.col("s.source_revenue_usd"))
         & (F.col("m.order_count") == F.col("s.source_order_count"))).alias("matches"),
    )


def order_total_mismatch(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Distinct order rows whose total or line count disagrees with their own lines."""
    lines = stg_items.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("price_usd").cast(REVENUE_TYPE).alias("lines_usd"),
        F.count_distinct("order_item_id").cast("bigint").alias("lines"))
    orders = stg_orders.distinct().where(F.col("price_usd").isNotNull()) \
        .select("order_id", "price_usd", "items_purchased")
    joined = orders.join(lines, "order_id", "inner")
    return joined.where(
        ~F.col("price_usd").eqNullSafe(F.col("lines_usd"))
        | ~F.col("items_purchased").eqNullSafe(F.col("lines"))
    ).select("order_id", "price_usd", "lines_usd", "items_purchased", "lines")


# Reference SQL (DuckDB dialect) for the checks, used by the tests.
_RAW_TABLES = ["website_sessions", "website_pageviews", "store_orders", "order_items",
               "order_item_refunds", "users", "products", "employees"]

TABLE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in _RAW_TABLES)

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)
         AS repeated_rows
       FROM {t}""" for t in _RAW_TABLES)

RESTATED_ORDERS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS versions, MIN(price_usd) AS min_price_usd,
       MAX(price_usd) AS max_price_usd
FROM (SELECT DISTINCT * FROM store_orders WHERE order_id IS NOT NULL)
GROUP BY order_id HAVING COUNT(*) > 1
"""

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       CAST(COUNT(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN
            (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphans,
       CAST(COUNT(*) FILTER (WHERE {cc} IS NULL) AS BIGINT) AS null_refs
       FROM {c}""" for c, cc, p, pc in STORE_LINKS)

DUPLICATE_ACCOUNTS_SQL = """
SELECT email_key, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS accounts,
       MIN(user_id) AS first_user_id, MIN(created_at) AS first_created_at
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key,
             user_id, created_at FROM users)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING COUNT(DISTINCT user_id) >= 2
"""

INVALID_ORDER_LINES_SQL = """
WITH l AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.is_primary_item, i.price_usd,
         i.order_id IN (SELECT order_id FROM store_orders WHERE order_id IS NOT NULL) AS order_found,
         i.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
           AS product_found
  FROM order_items i)
SELECT order_item_id, order_id, product_id, 'null_line_id' AS reason FROM l WHERE order_item_id IS NULL
UNION ALL SELECT order_item_id, order_id, product_id, 'null_order' FROM l WHERE order_id IS NULL
UNION ALL SELECT order_item_id, order_id, product_id, 'unknown_order' FROM l
  WHERE order_id IS NOT NULL AND NOT order_found
UNION ALL SELECT order_item_id, order_id, product_id, 'null_product' FROM l WHERE product_id IS NULL
UNION ALL SELECT order_item_id, order_id, product_id, 'unknown_product' FROM l
  WHERE product_id IS NOT NULL AND NOT product_found
UNION ALL SELECT order_item_id, order_id, product_id, 'bad_flag' FROM l
  WHERE is_primary_item IS NULL OR is_primary_item NOT IN (0, 1)
UNION ALL SELECT order_item_id, order_id, product_id, 'null_price' FROM l WHERE price_usd IS NULL
"""

ORDER_TOTAL_MISMATCH_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, created_at, website_session_id, user_id, primary_product_id,
         items_purchased, CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10,2)) AS price_usd,
         CAST(CAST(cogs_usd AS VARCHAR) AS DECIMAL(10,2)) AS cogs_usd
  FROM store_orders WHERE order_id IS NOT NULL),
i AS (
  SELECT DISTINCT order_item_id, created_at, order_id, product_id,
         CASE WHEN is_primary_item = 1 THEN TRUE WHEN is_primary_item = 0 THEN FALSE END AS f,
         CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10,2)) AS price_usd,
         CAST(CAST(cogs_usd AS VARCHAR) AS DECIMAL(10,2)) AS cogs_usd
  FROM order_items WHERE order_item_id IS NOT NULL),
l AS (
  SELECT order_id, CAST(SUM(price_usd) AS DECIMAL(20,2)) AS lines_usd,
         CAST(COUNT(DISTINCT order_item_id) AS BIGINT) AS lines
  FROM i WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.price_usd, l.lines_usd, o.items_purchased, l.lines
FROM (SELECT DISTINCT order_id, price_usd, items_purchased, created_at, website_session_id,
             user_id, primary_product_id, cogs_usd FROM o WHERE price_usd IS NOT NULL) o
JOIN l ON o.order_id = l.order_id
WHERE o.price_usd IS DISTINCT FROM l.lines_usd OR o.items_purchased IS DISTINCT FROM l.lines
"""
