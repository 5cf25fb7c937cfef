"""Retail reporting over the six-table shop snowflake.

Tables: ``departments``, ``categories``, ``products`` (fixed size),
``shop_customers``, ``shop_orders`` and ``order_lines`` (grow with the data).

Conventions shared by the reports:

* a *valid* order has a status other than ``CANCELED`` and ``SUSPECTED_FRAUD``;
* the order day is the date in the first ten characters of ``order_date``;
* money is summed exactly: each float subtotal is first rounded half-up to
  cents and the sum is a ``decimal(38,2)``.

Plan shape: order lines are first reduced to one row per order
(:func:`order_totals`), so the large join with ``shop_orders`` sees one row per
order and reuses the aggregate's hash partitioning on the order id. The three
dimension tables are joined plainly: Spark broadcasts them while their size allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import MONEY, cents, concat_text, date_prefix
from tessera.operators import aggregates as agg
from tessera.operators import models as mdl
from tessera.operators import profiling as prof
from tessera.operators import relational as rel
from tessera.operators import stretches as st
from tessera.operators import windows as win
from tessera.session import job_path, scratch_path
from tessera.sources.files import (read_csv_inferred, read_escaped, read_pairs, write_csv, write_escaped, write_pairs,
                                   write_parquet)
from tessera.sources.tables import read_table

INVALID_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")


# --- inputs -----------------------------------------------------------------

def orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with their order day, year and month."""
    o = read_table(spark, root, "shop_orders")
    day = date_prefix("order_date")
    return o.select("order_id", "order_customer_id", "order_status", "order_date",
                    day.alias("order_day"), F.year(day).alias("order_year"), F.month(day).alias("order_month"))


def valid(o: DataFrame) -> DataFrame:
    """Orders that are neither cancelled nor suspected fraud."""
    return o.where(~F.col("order_status").isin(*INVALID_STATUSES))


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the subtotal rounded to cents."""
    return read_table(spark, root, "order_lines").select(
        "order_item_id", "order_item_order_id", "order_item_product_id", "order_item_quantity",
        cents("order_item_subtotal").alias("amount"))


def order_totals(line_rows: DataFrame) -> DataFrame:
    """One row per order id present in the lines: exact total and line count."""
    return (line_rows.groupBy(F.col("order_item_order_id").alias("order_id"))
            .agg(F.sum("amount").cast(MONEY).alias("order_total"), F.count(F.lit(1)).alias("line_count")))


def product_dims(spark: SparkSession, root: str) -> DataFrame:
    """Product -> category -> department names (fixed-size tables, one row per product)."""
    p = read_table(spark, root, "products", ["product_id", "product_name", "product_category_id"])
    c = read_table(spark, root, "categories", ["category_id", "category_department_id", "category_name"])
    d = read_table(spark, root, "departments", ["department_id", "department_name"])
    return (p.join(c, p.product_category_id == c.category_id)
            .join(d, F.col("category_department_id") == d.department_id)
            .select("product_id", "product_name", "category_name", "department_name"))


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """Product -> category name, products whose category is missing left out."""
    p = read_table(spark, root, "products", ["product_id", "product_name", "product_category_id"])
    c = read_table(spark, root, "categories", ["category_id", "category_name"])
    return (p.join(c, p.product_category_id == c.category_id)
            .select("product_id", "product_name", "category_name"))


def customers(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "shop_customers", ["customer_id", "customer_fname", "customer_lname"])
    return c.withColumn("customer_name", concat_text(["customer_fname", "customer_lname"], " "))


def _lines_with_orders(spark: SparkSession, root: str, o: DataFrame) -> DataFrame:
    l = lines(spark, root)
    return l.join(o, l.order_item_order_id == o.order_id)


def _output(spark: SparkSession, job: str, out: str | None, root: str) -> str:
    return out or job_path(spark, job, root)


# --- curation ---------------------------------------------------------------

CURATION_ORDER = ["departments", "categories", "products", "shop_customers", "shop_orders", "order_lines"]
_KEYS = {"departments": "department_id", "categories": "category_id", "products": "product_id",
         "shop_customers": "customer_id", "shop_orders": "order_id", "order_lines": "order_item_id"}
# child table -> (foreign key column, parent table)
_REFERENCES = {
    "categories": [("category_department_id", "departments")],
    "products": [("product_category_id", "categories")],
    "shop_orders": [("order_customer_id", "shop_customers")],
    "order_lines": [("order_item_order_id", "shop_orders"), ("order_item_product_id", "products")],
}


def _flag_rows(df: DataFrame, key: str, refs: list[tuple[str, DataFrame]], extra_checks=()) -> DataFrame:
    """Adds ``reason`` (null when the row is kept) from key, reference and value checks."""
    dup = F.count(F.lit(1)).over(Window.partitionBy(key)) > 1
    flagged = df.withColumn("_dup", dup)
    conds = [(F.col(key).isNull(), "null key"), (F.col("_dup"), "duplicate key")]
    for i, (fk, parent_keys) in enumerate(refs):
        marker = f"_ref{i}"
        pk = parent_keys.select(F.col(parent_keys.columns[0]).alias(f"_pk{i}"), F.lit(True).alias(marker))
        flagged = flagged.join(pk, flagged[fk] == pk[f"_pk{i}"], "left").drop(f"_pk{i}")
        conds.append((F.col(marker).isNull(), f"missing {fk}"))
    conds.extend(extra_checks)
    reason = None
    for cond, text in conds:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    return flagged.withColumn("reason", reason)


def retail_curate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the six retail tables, checks keys and references parent first, and
    writes curated and quarantined rows.

    A row fails when its key is null or shared (all rows of that key fail), when a
    referenced parent is missing from the *kept* parent rows, or (orders) when the
    date does not parse. Each child stage reads its parents' curated output, which
    also cuts the lineage between stages. Returns one row per table with
    ``rows_read = rows_kept + rows_quarantined``.
    """
    base = _output(spark, "retail_curate", out, root)
    summaries = []
    for table in CURATION_ORDER:
        raw = read_table(spark, root, table)
        key = _KEYS[table]
        refs = [(fk, spark.read.parquet(f"{base}/curated/{parent}").select(_KEYS[parent]))
                for fk, parent in _REFERENCES.get(table, [])]
        checks = []
        if table == "shop_orders":
            checks.append((date_prefix("order_date").isNull(), "unparseable order_date"))
        flagged = _flag_rows(raw, key, refs, checks)
        kept = flagged.where(F.col("reason").isNull()).select(*raw.columns)
        if table == "shop_orders":
            kept = kept.withColumn("order_date", date_prefix("order_date"))
        quarantined = flagged.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"), "reason", F.to_json(F.struct(*raw.columns)).alias("record"))
        write_parquet(kept, f"{base}/curated/{table}")
        write_parquet(quarantined, f"{base}/quarantine/{table}")
        marks = (raw.select(F.lit("read").alias("_k"))
                 .unionByName(spark.read.parquet(f"{base}/curated/{table}").select(F.lit("kept").alias("_k")))
                 .unionByName(spark.read.parquet(f"{base}/quarantine/{table}").select(F.lit("q").alias("_k"))))
        summaries.append(marks.agg(F.count_if(F.col("_k") == "read").alias("rows_read"),
                                   F.count_if(F.col("_k") == "kept").alias("rows_kept"),
                                   F.count_if(F.col("_k") == "q").alias("rows_quarantined"))
                         .select(F.lit(table).alias("table_name"), "rows_read", "rows_kept", "rows_quarantined"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


# --- revenue reports --------------------------------------------------------

def department_revenue_frame(spark: SparkSession, root: str) -> DataFrame:
    """Valid revenue by department and order year (no output written)."""
    o = valid(orders(spark, root)).select("order_id", "order_year")
    l = lines(spark, root)
    dims = product_dims(spark, root)
    joined = (l.join(dims, l.order_item_product_id == dims.product_id)
              .join(o, l.order_item_order_id == o.order_id))
    return (joined.groupBy("department_name", F.col("order_year").cast("int").alias("order_year"))
            .agg(F.sum("amount").cast(MONEY).alias("revenue")))


DEPARTMENT_REVENUE_SCHEMA = "department_name string, order_year int, revenue decimal(38,2)"


def department_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship report: valid revenue by department and order year.

    Lines join their product, category and department (broadcast, fixed size)
    and their valid order (shuffle join on the order id); the final group by has
    a map-side partial aggregate. The report is written as CSV with a header,
    replacing earlier output, and the written report is returned.
    """
    path = _output(spark, "department_revenue", out, root)
    write_csv(department_revenue_frame(spark, root), path, header=True)
    return spark.read.schema(DEPARTMENT_REVENUE_SCHEMA).option("header", True).csv(path)


def revenue_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Revenue over all orders that have lines, divided by the number of such orders."""
    o = read_table(spark, root, "shop_orders", ["order_id"])
    totals = order_totals(lines(spark, root))
    per_order = totals.join(o, "order_id", "left_semi")
    return (per_order.agg(F.sum("order_total").cast(MONEY).alias("revenue"),
                          F.count(F.lit(1)).alias("orders"))
            .withColumn("revenue_per_order", F.col("revenue").cast("double") / F.col("orders")))


def _daily(spark: SparkSession, root: str) -> DataFrame:
    o = orders(spark, root).select("order_id", "order_day")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    return (per_order.groupBy("order_day")
            .agg(F.sum("order_total").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .withColumn("order_value", F.col("revenue").cast("double") / F.col("orders")))


def daily_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders with lines and revenue per order for each order day."""
    return _daily(spark, root)


def monthly_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the daily revenue-per-order ratios per calendar month, pooled over years."""
    return (_daily(spark, root).groupBy(F.month("order_day").alias("order_month"))
            .agg(F.avg("order_value").alias("avg_order_value"), F.count(F.lit(1)).alias("days")))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and line count by order year and month, every status."""
    o = orders(spark, root).select("order_id", "order_year", "order_month")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    return (per_order.groupBy(F.col("order_year").cast("int").alias("order_year"),
                              F.col("order_month").cast("int").alias("order_month"))
            .agg(F.sum("order_total").cast(MONEY).alias("revenue"),
                 F.sum("line_count").cast("bigint").alias("lines")))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Valid revenue by year and month, by year and in total, in one rollup pass."""
    o = valid(orders(spark, root)).select("order_id", "order_year", "order_month")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    rolled = agg.rollup(per_order, ["order_year", "order_month"],
                        [F.sum("order_total").cast(MONEY).alias("revenue")], gid="_gid")
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), F.col("order_year").cast("int").alias("order_year"),
                         F.col("order_month").cast("int").alias("order_month"), "revenue")


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct orders for every combination of order year and status."""
    o = orders(spark, root).select("order_id", "order_year", "order_status")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    cubed = agg.cube(per_order, ["order_year", "order_status"],
                     [F.sum("order_total").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders")],
                     gid="grouping_id")
    return cubed.select(F.col("grouping_id").cast("int").alias("grouping_id"),
                        F.col("order_year").cast("int").alias("order_year"), "order_status", "revenue", "orders")


def orders_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Order count per status as stored."""
    o = read_table(spark, root, "shop_orders", ["order_status"])
    return o.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def orders_by_day_status(spark: SparkSession, root: str) -> DataFrame:
    """Order count per order day and status."""
    o = orders(spark, root)
    return o.groupBy("order_day", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def large_cancelled_orders(spark: SparkSession, root: str, minimum: float = 1000) -> DataFrame:
    """Cancelled orders whose lines total at least ``minimum`` (inclusive)."""
    o = orders(spark, root).where(F.col("order_status") == "CANCELED")
    totals = order_totals(lines(spark, root)).where(F.col("order_total") >= F.lit(minimum).cast(MONEY))
    return (totals.join(o, "order_id")
            .select("order_id", "order_day", "order_customer_id", "order_total"))


def priciest_products(spark: SparkSession, root: str) -> DataFrame:
    """Every product at the highest price, via an uncorrelated scalar subquery."""
    p = read_table(spark, root, "products", ["product_id", "product_name", "product_price"])
    top = p.select(F.max("product_price")).scalar()
    return p.where(F.col("product_price") == top)


def _valid_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    o = valid(orders(spark, root)).select("order_id")
    l = lines(spark, root)
    return (l.join(o, l.order_item_order_id == o.order_id, "left_semi")
            .groupBy(F.col("order_item_product_id").alias("product_id"))
            .agg(F.sum("amount").cast(MONEY).alias("revenue")))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products earning most over valid orders."""
    p = read_table(spark, root, "products", ["product_id", "product_name"])
    revenue = _valid_product_revenue(spark, root).join(p, "product_id")
    ranked = win.top_k(revenue, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select(F.col("position").cast("int").alias("position"), "product_id", "product_name", "revenue")


def top_products_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per year and month, product names holding one of the ``k`` highest valid revenues."""
    o = valid(orders(spark, root)).select("order_id", "order_year", "order_month")
    p = read_table(spark, root, "products", ["product_id", "product_name"])
    l = lines(spark, root)
    by_name = (l.join(p, l.order_item_product_id == p.product_id)
               .join(o, l.order_item_order_id == o.order_id)
               .groupBy(F.col("order_year").cast("int").alias("order_year"),
                        F.col("order_month").cast("int").alias("order_month"), "product_name")
               .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    return win.top_k_values(by_name, ["order_year", "order_month"], [F.col("revenue").desc()], k)


def popular_categories(spark: SparkSession, root: str, k: int = 10, measure: str = "line_count") -> DataFrame:
    """The ``k`` most ordered category names with line counts and units; ``measure`` ranks."""
    l = lines(spark, root)
    pc = product_categories(spark, root)
    counts = (l.join(pc, l.order_item_product_id == pc.product_id).groupBy("category_name")
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("order_item_quantity").cast("bigint").alias("units")))
    ranked = win.top_k(counts, [F.col(measure).desc(), F.col("category_name").asc()], k)
    return ranked.select(F.col("position").cast("int").alias("position"), "category_name", "line_count", "units")


def category_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Valid revenue per category name and year in four quarter columns and a total."""
    o = valid(orders(spark, root)).select("order_id", "order_year", F.quarter("order_day").alias("q"))
    l = lines(spark, root)
    pc = product_categories(spark, root)
    joined = (l.join(pc, l.order_item_product_id == pc.product_id)
              .join(o, l.order_item_order_id == o.order_id)
              .withColumn("order_year", F.col("order_year").cast("int")))
    zero = F.lit(0).cast(MONEY)
    wide = agg.pivot(joined, ["category_name", "order_year"], "q", [1, 2, 3, 4],
                     F.sum("amount").cast(MONEY), names=["q1", "q2", "q3", "q4"], fill=zero)
    total = (F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")).cast(MONEY)
    return wide.select("category_name", "order_year", *[F.col(q).cast(MONEY).alias(q) for q in
                                                        ["q1", "q2", "q3", "q4"]], total.alias("total"))


def _customer_spend(spark: SparkSession, root: str, o: DataFrame, keys: list[str]) -> DataFrame:
    c = customers(spark, root).select("customer_id", "customer_name")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    spend = per_order.groupBy(*keys, F.col("order_customer_id").alias("customer_id")).agg(
        F.sum("order_total").cast(MONEY).alias("spend"))
    return spend.join(c, "customer_id")


def top_customer_by_day(spark: SparkSession, root: str) -> DataFrame:
    """For each order day, every known customer whose valid spend equals the day's highest."""
    o = valid(orders(spark, root)).select("order_id", "order_customer_id", "order_day")
    spend = _customer_spend(spark, root, o, ["order_day"])
    best = win.top_k_with_ties(spend, ["order_day"], [F.col("spend").desc()], 1, name="_rank")
    return best.select("order_day", "customer_id", "customer_name", "spend")


def top_customers_by_month(spark: SparkSession, root: str, year: int = 2022, k: int = 3) -> DataFrame:
    """In each month of ``year``, known customers holding the ``k`` highest valid spends."""
    o = (valid(orders(spark, root))
         .where((F.col("order_date") >= f"{year:04d}-01-01") & (F.col("order_date") < f"{year + 1:04d}-01-01"))
         .where(F.col("order_year") == year)
         .select("order_id", "order_customer_id", F.col("order_month").cast("int").alias("order_month")))
    spend = _customer_spend(spark, root, o, ["order_month"])
    ranked = win.top_k_values(spend, ["order_month"], [F.col("spend").desc()], k)
    return ranked.select("order_month", "customer_id", "customer_name", "spend",
                         F.col("dense_rank").cast("int").alias("dense_rank"))


def basket_pairs(spark: SparkSession, root: str, minimum: float = 300) -> DataFrame:
    """Distinct unordered product pairs in orders totalling at least ``minimum``."""
    items = lines(spark, root).withColumnsRenamed({"order_item_order_id": "order_id", "order_item_product_id": "product"})
    pairs = rel.theta_self_join(items, "order_id", "product", order_total=F.sum("amount").cast(MONEY))
    return pairs.where(F.col("order_total") >= F.lit(minimum).cast(MONEY))


def _month_orders(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Valid orders dated in ``month`` (yyyy-MM); the text range filter reaches the Parquet scan."""
    year, mon = (int(x) for x in month.split("-"))
    lo = f"{year:04d}-{mon:02d}"
    return (valid(orders(spark, root)).where(F.col("order_date").startswith(lo))
            .where((F.col("order_year") == year) & (F.col("order_month") == mon)))


def inactive_customers(spark: SparkSession, root: str, month: str = "2022-08") -> DataFrame:
    """Customers without a valid order with lines in ``month``."""
    o = _month_orders(spark, root, month).select("order_id", "order_customer_id")
    l = lines(spark, root)
    active = o.join(l, o.order_id == l.order_item_order_id, "left_semi").select(
        F.col("order_customer_id").alias("customer_id"))
    c = customers(spark, root)
    return rel.anti_join(c, active, "customer_id").select("customer_id", "customer_name")


def frequent_customers(spark: SparkSession, root: str, month: str = "2022-08", n: int = 5) -> DataFrame:
    """Known customers with more than ``n`` valid order lines in ``month``."""
    o = _month_orders(spark, root, month).select("order_id", "order_customer_id")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    counts = agg.having(per_order, ["order_customer_id"],
                        [F.sum("line_count").cast("bigint").alias("line_count"), F.count(F.lit(1)).alias("orders")],
                        F.col("line_count") > n).withColumnRenamed("order_customer_id", "customer_id")
    c = customers(spark, root)
    return counts.join(c, "customer_id").select("customer_id", "customer_fname", "customer_lname",
                                                 "line_count", "orders")


# --- window reports ---------------------------------------------------------

def returning_customer_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and order day: the first order day and whether the day is a return."""
    o = orders(spark, root).select("order_customer_id", "order_day")
    return win.flag_returning(o, "order_customer_id", "order_day", first="first_order_day")


def customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per valid order with lines, the customer's cumulative spend by day (ties shared) and by order.

    The same-day total is the running sum at that day's last order, found per (customer, day).
    """
    o = valid(orders(spark, root)).select("order_id", "order_customer_id", "order_day")
    per_order = order_totals(lines(spark, root)).join(o, "order_id").select(
        "order_id", "order_customer_id", "order_day", "order_total")
    by_order = st.running_sum(per_order, ["order_customer_id"], F.trunc("order_day", "week"), ["order_day", "order_id"],
                              F.col("order_total"), "order_total_running")
    # Orders of one day share the running total reached by that day's last order.
    day_end = by_order.groupBy("order_customer_id", "order_day").agg(
        F.max_by("order_total_running", "order_id").alias("running_total_day"))
    return (by_order.join(day_end, ["order_customer_id", "order_day"])
            .select("order_id", "order_customer_id", "order_day", "order_total",
                    F.col("running_total_day").cast(MONEY).alias("running_total_day"),
                    F.col("order_total_running").cast(MONEY).alias("running_total_order")))


def order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the customer's previous and next order days and the gap in days."""
    o = orders(spark, root).select("order_id", "order_customer_id", "order_day")
    place = ["order_customer_id"], F.trunc("order_day", "week"), ["order_day", "order_id"]
    out = st.following(st.previous(o, *place, {"order_day": "prev_order_day"}), *place, {"order_day": "next_order_day"})
    return out.select("order_id", "order_customer_id", "order_day", "prev_order_day", "next_order_day",
                      F.datediff("order_day", "prev_order_day").cast("int").alias("days_since_prev"))


def trailing_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily valid revenue with a 3-day trailing mean and a centred 3-row mean.

    The daily table has one row per calendar day, bounded by the date span rather
    than the data size, so its unkeyed windows run on a small input.
    """
    o = valid(orders(spark, root)).select("order_id", "order_day")
    daily = (order_totals(lines(spark, root)).join(o, "order_id").groupBy("order_day")
             .agg(F.sum("order_total").cast("double").alias("revenue")))
    out = win.trailing_average(daily, [], "order_day", "revenue", 3, name="trailing_3day_avg")
    return win.centered_average(out, [], ["order_day"], "revenue", name="centered_avg")


def product_price_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each product's price rank in its category by rank, dense rank and row number, and its gap to the top."""
    p = read_table(spark, root, "products", ["product_id", "product_category_id", "product_price"])
    w = Window.partitionBy("product_category_id").orderBy(F.col("product_price").desc())
    w_row = Window.partitionBy("product_category_id").orderBy(F.col("product_price").desc(), F.col("product_id"))
    top = F.max("product_price").over(Window.partitionBy("product_category_id"))
    return p.select("product_id", "product_category_id", "product_price",
                    F.rank().over(w).alias("price_rank"), F.dense_rank().over(w).alias("price_dense_rank"),
                    F.row_number().over(w_row).alias("price_row_number"),
                    (top.cast("double") - F.col("product_price").cast("double")).alias("price_gap"))


def top_priced_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` priciest products of each category, products tied with the k-th kept."""
    p = read_table(spark, root, "products", ["product_category_id", "product_id", "product_name", "product_price"])
    ranked = win.top_k_with_ties(p, ["product_category_id"], [F.col("product_price").desc()], k, name="price_rank")
    return ranked.select("product_category_id", "product_id", "product_name", "product_price",
                         F.col("price_rank").cast("int").alias("price_rank"))


# --- distributions ----------------------------------------------------------

def order_value_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of order totals; the maximum falls in the last bin, empty bins kept."""
    totals = order_totals(lines(spark, root)).select(F.col("order_total").cast("double").alias("t"))
    lo = totals.select(F.min("t")).scalar()
    hi = totals.select(F.max("t")).scalar()
    width = (hi - lo) / F.lit(bins)
    raw_bin = F.floor((F.col("t") - lo) / width).cast("int") + 1
    binned = totals.withColumn("bin", F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("orders"), F.avg("t").alias("mean_total"))
    grid = binned.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"), "mean_total"))


def order_value_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: mean, exact quartiles, whiskers at 1.5 IQR and outlier count."""
    o = orders(spark, root).select("order_id", F.substring("order_date", 1, 7).alias("order_month"))
    totals = (order_totals(lines(spark, root)).join(o, "order_id")
              .select("order_month", F.col("order_total").cast("double").alias("t")))
    quartiles = prof.exact_quantiles(totals, ["order_month"], "t", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    stats = (totals.groupBy("order_month").agg(F.count(F.lit(1)).alias("orders"), F.avg("t").alias("mean"))
             .join(quartiles, "order_month")
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    fences = stats.select("order_month", (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
                          (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"))
    whiskers = (totals.join(fences, "order_month")
                .groupBy("order_month")
                .agg(F.min(F.when(F.col("t") >= F.col("lo_fence"), F.col("t"))).alias("whisker_low"),
                     F.max(F.when(F.col("t") <= F.col("hi_fence"), F.col("t"))).alias("whisker_high"),
                     F.count_if((F.col("t") < F.col("lo_fence")) | (F.col("t") > F.col("hi_fence"))).alias("outliers")))
    return stats.join(whiskers, "order_month").select(
        "order_month", "orders", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def lapsed_customers(spark: SparkSession, root: str, before: int = 2021, after: int = 2022) -> DataFrame:
    """Customers with a valid order in ``before`` and none in ``after``."""
    o = valid(orders(spark, root))
    a = o.where(F.col("order_year") == before).select("order_customer_id")
    b = o.where(F.col("order_year") == after).select("order_customer_id")
    return rel.except_distinct(a, b)


def hash_uniform(seed: int, *cols: str):
    """A number in [0, 1) fixed by the seed and the columns, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def order_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Repeatable Bernoulli sample of orders: kept when a seeded hash of the id is below ``fraction``.

    Smaller fractions with the same seed give subsets of larger ones.
    """
    o = read_table(spark, root, "shop_orders")
    return o.where(hash_uniform(seed, "order_id") < fraction)


# --- customer value -----------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: number and value of valid orders, the first and the latest of them, and days since the latest."""
    o = valid(orders(spark, root)).where("order_day is not null").select("order_id", "order_customer_id", "order_day")
    per_order = order_totals(lines(spark, root)).join(o, "order_id")
    place = F.struct("order_day", "order_id")
    found = per_order.groupBy("order_customer_id").agg(
        F.count("*").alias("orders"), F.sum("order_total").cast("double").alias("spend"),
        F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day"),
        F.min_by("order_total", place).cast("double").alias("first_value"),
        F.max_by("order_total", place).cast("double").alias("last_value"))
    return found.withColumn("days_since_last", F.datediff(per_order.agg(F.max("order_day")).scalar(), "last_day"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new customers who order again in every later month.

    Orders are first reduced to one row per customer and month, so no customer weighs more than the calendar.
    """
    months = valid(orders(spark, root)).where("order_day is not null").select(
        "order_customer_id", F.trunc("order_day", "month").alias("month")).distinct()
    joined = months.groupBy("order_customer_id").agg(F.min("month").alias("cohort_month"))
    active = months.join(joined, "order_customer_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    last = F.months_between(months.agg(F.max("month")).scalar(), "cohort_month").cast("int")
    cohorts = joined.groupBy("cohort_month").agg(F.count("*").alias("customers")).select(
        "cohort_month", "customers", F.explode(F.sequence(F.lit(0), last)).alias("months_after"))
    cohorts = cohorts.withColumn("month", F.add_months("cohort_month", F.col("months_after")))
    count = F.coalesce("active", F.lit(0).cast("bigint"))
    return cohorts.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "months_after", "customers", count.alias("active"), (count / F.col("customers")).alias("retention"))


def customer_file_exchange(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports the customers as comma, tab and bar separated files and as ``column=value`` lines, and reads all back.

    Replaces earlier output. The types that a receiver would infer from the comma separated files are written beside them.
    """
    path = _output(spark, "customer_file_exchange", out, root)
    c = read_table(spark, root, "shop_customers")
    received = []
    for name, sep in (("csv", ","), ("tsv", "\t"), ("psv", "|")):
        write_escaped(c, f"{path}/{name}", sep)
        received.append(read_escaped(spark, f"{path}/{name}", c.schema, sep).select(F.lit(name).alias("format"), "*"))
    write_pairs(c, f"{path}/kv")
    received.append(read_pairs(spark, f"{path}/kv", c.schema).select(F.lit("kv").alias("format"), "*"))
    types = read_csv_inferred(spark, f"{path}/csv").dtypes
    write_csv(spark.createDataFrame(types, "column_name string, inferred_type string"), f"{path}/csv_types")
    return reduce(DataFrame.unionByName, received)


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table of its own, so that what leads to them is worked out once."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


RETURN_FEATURES = ["many", "recency", "tenure", "gap", "lately", "spend"]


def _return_features(per_order: DataFrame, day: str) -> DataFrame:
    """What each customer's orders before ``day`` tell about the next ones."""
    day = F.to_date(F.lit(day))
    log = lambda c: F.log1p(c.cast("double"))
    found = per_order.where(F.col("order_day") < day).groupBy("order_customer_id").agg(
        F.count("*").alias("orders"), F.datediff(day, F.max("order_day")).alias("since_last"), F.datediff(day, F.min("order_day")).alias("since_first"),
        F.count_if(F.col("order_day") >= F.date_sub(day, 90)).alias("last_quarter"), F.sum("order_total").alias("total"))
    return found.select("order_customer_id", log(F.col("orders")).alias("many"), log(F.col("since_last")).alias("recency"), log(F.col("since_first")).alias("tenure"),
                        (F.col("orders") / (F.col("since_first") + 30)).alias("gap"), log(F.col("last_quarter")).alias("lately"), log(F.greatest("total", F.lit(0))).alias("spend"))


def customer_return_model(spark: SparkSession, root: str, out: str | None = None, learn: str = "2022-07-01", score: str = "2022-10-01",
                          end: str = "2023-01-01") -> DataFrame:
    """How likely each customer orders again from ``score`` on and before ``end``, and whether it happened.

    The model learns who came back from ``learn`` on and before ``score``, saves itself under the output folder and scores from there.
    Where nothing can be learnt, everyone gets the share of those who came back.
    """
    path = out or job_path(spark, "customer_return_model", root)
    o = valid(orders(spark, root)).where("order_day is not null").select("order_id", "order_customer_id", "order_day")
    # stored once, since the labels, the scaler and the model each read them
    per_order = _stored(order_totals(lines(spark, root)).join(o, "order_id").where("order_customer_id is not null"), "customer-orders")

    def with_label(first: str, last: str) -> DataFrame:
        back = per_order.where((F.col("order_day") >= F.lit(first).cast("date")) & (F.col("order_day") < F.lit(last).cast("date")))
        back = back.select("order_customer_id", F.lit(1).alias("came")).distinct()
        return _return_features(per_order, first).join(back, "order_customer_id", "left").withColumn("label", F.coalesce("came", F.lit(0)))

    known, wanted = _stored(with_label(learn, score), "known-customers"), with_label(score, end)
    share, n = known.agg(F.avg("label"), F.count("*")).first()
    if not n or share in (0, 1):
        return wanted.select("order_customer_id", F.lit(float(share or 0)).alias("probability"), F.col("label").alias("returned"))
    model = mdl.save_and_reload(mdl.fit_pipeline(known, [], RETURN_FEATURES, mdl.logistic(reg=0.001), scale=True), f"{path}/model")
    return model.transform(wanted).select("order_customer_id", mdl.positive_probability().alias("probability"), F.col("label").alias("returned"))


# --- reference SQL (DuckDB, tables registered as views under their names) ----

_ORDERS_SQL = """(SELECT order_id, order_customer_id, order_status, order_date,
        TRY_CAST(substr(order_date, 1, 10) AS DATE) AS order_day,
        CAST(year(TRY_CAST(substr(order_date, 1, 10) AS DATE)) AS INTEGER) AS order_year,
        CAST(month(TRY_CAST(substr(order_date, 1, 10) AS DATE)) AS INTEGER) AS order_month,
        CAST(quarter(TRY_CAST(substr(order_date, 1, 10) AS DATE)) AS INTEGER) AS order_quarter
   FROM shop_orders)"""
_LINES_SQL = """(SELECT order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
        CAST(order_item_subtotal AS DECIMAL(18,2)) AS amount FROM order_lines)"""
_VALID = "order_status NOT IN ('CANCELED', 'SUSPECTED_FRAUD')"

DEPARTMENT_REVENUE_SQL = f"""
SELECT d.department_name, o.order_year, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue
FROM {_LINES_SQL} l
JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
JOIN products p ON l.order_item_product_id = p.product_id
JOIN categories c ON p.product_category_id = c.category_id
JOIN departments d ON c.category_department_id = d.department_id
WHERE o.{_VALID}
GROUP BY d.department_name, o.order_year
"""

REVENUE_PER_ORDER_SQL = f"""
SELECT CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT l.order_item_order_id) AS BIGINT) AS orders,
       CAST(SUM(l.amount) AS DOUBLE) / NULLIF(COUNT(DISTINCT l.order_item_order_id), 0) AS revenue_per_order
FROM {_LINES_SQL} l WHERE l.order_item_order_id IN (SELECT order_id FROM shop_orders)
"""

DAILY_ORDER_VALUE_SQL = f"""
SELECT o.order_day, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(l.amount) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS order_value
FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
GROUP BY o.order_day
"""

MONTHLY_ORDER_VALUE_SQL = f"""
SELECT CAST(month(order_day) AS INTEGER) AS order_month, AVG(order_value) AS avg_order_value,
       CAST(COUNT(*) AS BIGINT) AS days
FROM ({DAILY_ORDER_VALUE_SQL}) d GROUP BY 1
"""

MONTHLY_REVENUE_SQL = f"""
SELECT o.order_year, o.order_month, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines
FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
GROUP BY o.order_year, o.order_month
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE GROUPING(o.order_year, o.order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       o.order_year, o.order_month, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue
FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
WHERE o.{_VALID}
GROUP BY ROLLUP (o.order_year, o.order_month)
"""

REVENUE_CUBE_SQL = f"""
SELECT CAST(GROUPING(o.order_year, o.order_status) AS INTEGER) AS grouping_id, o.order_year, o.order_status,
       CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
GROUP BY CUBE (o.order_year, o.order_status)
"""

ORDERS_BY_STATUS_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS orders FROM shop_orders GROUP BY order_status
"""

ORDERS_BY_DAY_STATUS_SQL = f"""
SELECT order_day, order_status, CAST(COUNT(*) AS BIGINT) AS orders FROM {_ORDERS_SQL} o GROUP BY 1, 2
"""

LARGE_CANCELLED_ORDERS_SQL = f"""
SELECT o.order_id, o.order_day, o.order_customer_id, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS order_total
FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
WHERE o.order_status = 'CANCELED'
GROUP BY 1, 2, 3 HAVING SUM(l.amount) >= 1000
"""

PRICIEST_PRODUCTS_SQL = """
SELECT product_id, product_name, product_price FROM products
WHERE product_price = (SELECT MAX(product_price) FROM products)
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, revenue
FROM (SELECT p.product_id, p.product_name, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue
      FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
      JOIN products p ON l.order_item_product_id = p.product_id
      WHERE o.{_VALID} GROUP BY 1, 2) r
QUALIFY position <= 10
"""

TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT order_year, order_month, product_name, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY order_year, order_month ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM (SELECT o.order_year, o.order_month, p.product_name, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS revenue
      FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
      JOIN products p ON l.order_item_product_id = p.product_id
      WHERE o.{_VALID} GROUP BY 1, 2, 3) r
QUALIFY dense_rank <= 5
"""

POPULAR_CATEGORIES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_count DESC, category_name) AS INTEGER) AS position,
       category_name, line_count, units
FROM (SELECT c.category_name, CAST(COUNT(*) AS BIGINT) AS line_count,
             CAST(SUM(l.order_item_quantity) AS BIGINT) AS units
      FROM {_LINES_SQL} l JOIN products p ON l.order_item_product_id = p.product_id
      JOIN categories c ON p.product_category_id = c.category_id GROUP BY 1) r
QUALIFY position <= 10
"""

CATEGORY_QUARTERS_SQL = f"""
SELECT category_name, order_year, q1, q2, q3, q4, CAST(q1 + q2 + q3 + q4 AS DECIMAL(38,2)) AS total
FROM (SELECT c.category_name, o.order_year,
        CAST(COALESCE(SUM(l.amount) FILTER (WHERE o.order_quarter = 1), 0) AS DECIMAL(38,2)) AS q1,
        CAST(COALESCE(SUM(l.amount) FILTER (WHERE o.order_quarter = 2), 0) AS DECIMAL(38,2)) AS q2,
        CAST(COALESCE(SUM(l.amount) FILTER (WHERE o.order_quarter = 3), 0) AS DECIMAL(38,2)) AS q3,
        CAST(COALESCE(SUM(l.amount) FILTER (WHERE o.order_quarter = 4), 0) AS DECIMAL(38,2)) AS q4
      FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
      JOIN products p ON l.order_item_product_id = p.product_id
      JOIN categories c ON p.product_category_id = c.category_id
      WHERE o.{_VALID} GROUP BY 1, 2) r
"""

_SPEND_SQL = f"""(SELECT o.order_day, o.order_year, o.order_month, o.order_customer_id AS customer_id, l.amount
   FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id WHERE o.{_VALID})"""

TOP_CUSTOMER_BY_DAY_SQL = f"""
SELECT s.order_day, s.customer_id, c.customer_fname || ' ' || c.customer_lname AS customer_name, s.spend
FROM (SELECT order_day, customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend FROM {_SPEND_SQL} x
      WHERE customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY 1, 2) s
JOIN shop_customers c ON s.customer_id = c.customer_id
QUALIFY RANK() OVER (PARTITION BY s.order_day ORDER BY s.spend DESC) = 1
"""

TOP_CUSTOMERS_BY_MONTH_SQL = f"""
SELECT s.order_month, s.customer_id, c.customer_fname || ' ' || c.customer_lname AS customer_name, s.spend,
       CAST(DENSE_RANK() OVER (PARTITION BY s.order_month ORDER BY s.spend DESC) AS INTEGER) AS dense_rank
FROM (SELECT order_month, customer_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS spend FROM {_SPEND_SQL} x
      WHERE order_year = 2022 AND customer_id IN (SELECT customer_id FROM shop_customers) GROUP BY 1, 2) s
JOIN shop_customers c ON s.customer_id = c.customer_id
QUALIFY dense_rank <= 3
"""

BASKET_PAIRS_SQL = f"""
WITH totals AS (SELECT order_item_order_id AS order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS order_total
                FROM {_LINES_SQL} l GROUP BY 1 HAVING SUM(amount) >= 300),
     items AS (SELECT DISTINCT order_item_order_id AS order_id, order_item_product_id AS product FROM order_lines)
SELECT a.order_id, a.product AS product_a, b.product AS product_b, t.order_total
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
JOIN totals t ON a.order_id = t.order_id
"""

INACTIVE_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_fname || ' ' || c.customer_lname AS customer_name
FROM shop_customers c
WHERE c.customer_id NOT IN (
  SELECT o.order_customer_id FROM {_ORDERS_SQL} o
  WHERE o.{_VALID} AND o.order_year = 2022 AND o.order_month = 8
    AND o.order_id IN (SELECT order_item_order_id FROM order_lines))
"""

FREQUENT_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_fname, c.customer_lname, x.line_count, x.orders
FROM (SELECT o.order_customer_id AS customer_id, CAST(COUNT(*) AS BIGINT) AS line_count,
             CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
      FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id
      WHERE o.{_VALID} AND o.order_year = 2022 AND o.order_month = 8 GROUP BY 1) x
JOIN shop_customers c ON c.customer_id = x.customer_id
WHERE x.line_count > 5
"""

RETURNING_CUSTOMER_FLAGS_SQL = f"""
SELECT order_customer_id, order_day, MIN(order_day) OVER (PARTITION BY order_customer_id) AS first_order_day,
       order_day > MIN(order_day) OVER (PARTITION BY order_customer_id) AS is_returning
FROM (SELECT DISTINCT order_customer_id, order_day FROM {_ORDERS_SQL} o) d
"""

_ORDER_TOTALS_SQL = f"""(SELECT o.order_id, o.order_customer_id, o.order_day, o.order_status,
        CAST(SUM(l.amount) AS DECIMAL(38,2)) AS order_total
   FROM {_LINES_SQL} l JOIN {_ORDERS_SQL} o ON l.order_item_order_id = o.order_id GROUP BY 1, 2, 3, 4)"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT order_id, order_customer_id, order_day, order_total,
  CAST(SUM(order_total) OVER (PARTITION BY order_customer_id ORDER BY order_day
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total_day,
  CAST(SUM(order_total) OVER (PARTITION BY order_customer_id ORDER BY order_day, order_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total_order
FROM {_ORDER_TOTALS_SQL} t WHERE {_VALID}
"""

ORDER_GAPS_SQL = f"""
SELECT order_id, order_customer_id, order_day,
  LAG(order_day) OVER w AS prev_order_day, LEAD(order_day) OVER w AS next_order_day,
  CAST(order_day - LAG(order_day) OVER w AS INTEGER) AS days_since_prev
FROM {_ORDERS_SQL} o
WINDOW w AS (PARTITION BY order_customer_id ORDER BY order_day, order_id)
"""

TRAILING_DAILY_REVENUE_SQL = f"""
SELECT order_day, revenue,
  AVG(revenue) OVER (ORDER BY order_day RANGE BETWEEN INTERVAL 2 DAY PRECEDING AND CURRENT ROW) AS trailing_3day_avg,
  AVG(revenue) OVER (ORDER BY order_day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centered_avg
FROM (SELECT order_day, CAST(SUM(order_total) AS DOUBLE) AS revenue FROM {_ORDER_TOTALS_SQL} t
      WHERE {_VALID} GROUP BY 1) d
"""

PRODUCT_PRICE_RANKS_SQL = """
SELECT product_id, product_category_id, product_price,
  CAST(RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS price_rank,
  CAST(DENSE_RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS price_dense_rank,
  CAST(ROW_NUMBER() OVER (PARTITION BY product_category_id ORDER BY product_price DESC, product_id)
       AS INTEGER) AS price_row_number,
  CAST(MAX(product_price) OVER (PARTITION BY product_category_id) AS DOUBLE)
    - CAST(product_price AS DOUBLE) AS price_gap
FROM products
"""

TOP_PRICED_PER_CATEGORY_SQL = """
SELECT product_category_id, product_id, product_name, product_price,
  CAST(RANK() OVER (PARTITION BY product_category_id ORDER BY product_price DESC) AS INTEGER) AS price_rank
FROM products QUALIFY price_rank <= 3
"""

ORDER_VALUE_HISTOGRAM_SQL = f"""
WITH t AS (SELECT CAST(SUM(amount) AS DOUBLE) AS t FROM {_LINES_SQL} l GROUP BY order_item_order_id),
     s AS (SELECT MIN(t) AS lo, MAX(t) AS hi, (MAX(t) - MIN(t)) / 20 AS width FROM t),
     b AS (SELECT CASE WHEN s.hi = s.lo THEN 1
                       ELSE LEAST(CAST(FLOOR((t.t - s.lo) / s.width) AS INTEGER) + 1, 20) END AS bin, t.t
           FROM t, s),
     g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, s.lo + (g.bin - 1) * s.width AS lower, s.lo + g.bin * s.width AS upper,
       CAST(COUNT(b.t) AS BIGINT) AS orders, AVG(b.t) AS mean_total
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, s.lo, s.width
"""

ORDER_VALUE_BOX_STATS_SQL = f"""
WITH t AS (SELECT substr(o.order_date, 1, 7) AS order_month, CAST(SUM(l.amount) AS DOUBLE) AS t
           FROM {_LINES_SQL} l JOIN shop_orders o ON l.order_item_order_id = o.order_id
           GROUP BY o.order_id, 1),
     s AS (SELECT order_month, CAST(COUNT(*) AS BIGINT) AS orders, AVG(t) AS mean,
                  quantile_cont(t, 0.25) AS q1, quantile_cont(t, 0.5) AS median, quantile_cont(t, 0.75) AS q3
           FROM t GROUP BY 1)
SELECT s.order_month, s.orders, s.mean, s.q1, s.median, s.q3,
       MIN(t.t) FILTER (WHERE t.t >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
       MAX(t.t) FILTER (WHERE t.t <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high,
       CAST(COUNT(*) FILTER (WHERE t.t < s.q1 - 1.5 * (s.q3 - s.q1) OR t.t > s.q3 + 1.5 * (s.q3 - s.q1))
            AS BIGINT) AS outliers
FROM s JOIN t ON s.order_month = t.order_month
GROUP BY s.order_month, s.orders, s.mean, s.q1, s.median, s.q3
"""

LAPSED_CUSTOMERS_SQL = f"""
SELECT order_customer_id FROM {_ORDERS_SQL} o WHERE {_VALID} AND order_year = 2021
EXCEPT
SELECT order_customer_id FROM {_ORDERS_SQL} o WHERE {_VALID} AND order_year = 2022
"""


def purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: purchases (order lines of existing orders, any status), distinct buyers,
    exact revenue, and the most bought product by units (ties to the lowest id).

    The top product is an uncorrelated scalar subquery over the per-product totals,
    so the one-row result needs no join.
    """
    o = read_table(spark, root, "shop_orders", ["order_id", "order_customer_id"])
    l = lines(spark, root)
    joined = l.join(o, l.order_item_order_id == o.order_id)
    per_product = joined.groupBy(F.col("order_item_product_id").alias("product_id")).agg(
        F.sum("order_item_quantity").cast("bigint").alias("units"))
    best = F.struct(F.col("units"), (-F.col("product_id")).alias("_neg_id"))
    top_id = per_product.select(F.max_by("product_id", best)).scalar()
    top_units = per_product.select(F.max("units")).scalar()
    return joined.agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("order_customer_id").alias("buyers"),
                      F.sum("amount").cast(MONEY).alias("revenue")).select(
        "purchases", "buyers", "revenue", top_id.alias("top_product_id"), top_units.alias("top_product_units"))


PURCHASE_SUMMARY_SQL = f"""
WITH j AS (SELECT l.*, o.order_customer_id FROM {_LINES_SQL} l JOIN shop_orders o ON l.order_item_order_id = o.order_id),
p AS (SELECT order_item_product_id AS product_id, CAST(SUM(order_item_quantity) AS BIGINT) AS units FROM j GROUP BY 1)
SELECT CAST(COUNT(*) AS BIGINT) AS purchases, CAST(COUNT(DISTINCT order_customer_id) AS BIGINT) AS buyers,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       (SELECT product_id FROM p ORDER BY units DESC, product_id LIMIT 1) AS top_product_id,
       (SELECT MAX(units) FROM p) AS top_product_units
FROM j
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH v AS (SELECT o.order_id, o.order_customer_id, o.order_day, SUM(l.amount) AS amount
   FROM {_ORDERS_SQL} o JOIN {_LINES_SQL} l ON l.order_item_order_id = o.order_id
   WHERE o.{_VALID} AND o.order_day IS NOT NULL GROUP BY ALL)
SELECT order_customer_id, COUNT(*) AS orders, CAST(SUM(amount) AS DOUBLE) AS spend, MIN(order_day) AS first_day,
       MAX(order_day) AS last_day, CAST(arg_min(amount, (order_day, order_id)) AS DOUBLE) AS first_value,
       CAST(arg_max(amount, (order_day, order_id)) AS DOUBLE) AS last_value,
       CAST((SELECT MAX(order_day) FROM v) - MAX(order_day) AS INTEGER) AS days_since_last
FROM v GROUP BY order_customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT order_customer_id AS c, date_trunc('month', order_day) AS m FROM {_ORDERS_SQL} o
   WHERE {_VALID} AND order_day IS NOT NULL),
n AS (SELECT c, MIN(m) AS cohort FROM v GROUP BY c),
s AS (SELECT cohort, COUNT(*) AS customers FROM n GROUP BY cohort),
g AS (SELECT cohort, customers, unnest(range(date_diff('month', cohort, (SELECT MAX(m) FROM v)) + 1)) AS k FROM s)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_after, customers, COUNT(v.c) AS active,
       COUNT(v.c) / customers AS retention
FROM g JOIN n ON n.cohort = g.cohort
LEFT JOIN v ON v.c = n.c AND date_diff('month', g.cohort, v.m) = k
GROUP BY g.cohort, k, customers
"""

CUSTOMER_FILE_EXCHANGE_SQL = """
SELECT f.format, c.* FROM shop_customers c, (VALUES ('csv'), ('tsv'), ('psv'), ('kv')) f(format)
"""
