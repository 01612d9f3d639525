"""Reports over the ``sales_analysis`` mart.

Every report is an aggregation with map-side combine over the mart, followed
where needed by a window or top-k over the (small) aggregated rows.  Defaults
follow the mart's documented reports: pending and canceled orders count as
revenue, and ``order_total`` repeats on every line of its order, so
``top_customers`` and ``order_status_share`` count an order once per line
unless ``grain="order"`` is asked for.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the shop tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions.columns import month_start
from martworks.functions.convert import fold_case_and_accents
from martworks.operators.derive import ntz_literal
from martworks.operators.ranking import percent_of_total, sort_by_measure, top_k, top_k_per_group
from martworks.plans.sales import MART_SQL

AS_OF = dt.datetime(2025, 1, 1)

REVENUE = "total_price_per_product"


def _mart_sql(body: str) -> str:
    return f"WITH m AS ({MART_SQL})\n{body}"


# --- revenue -----------------------------------------------------------------

def revenue_by_category(mart: DataFrame) -> DataFrame:
    """Line revenue per exact category name, highest first; namesake categories merge."""
    agg = mart.groupBy("category_name").agg(F.sum(REVENUE).alias("total_revenue"))
    return sort_by_measure(agg, "total_revenue", ["category_name"])


REVENUE_BY_CATEGORY_SQL = _mart_sql("""
SELECT category_name, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS total_revenue
FROM m GROUP BY category_name ORDER BY total_revenue DESC, category_name
""")


def revenue_by_category_collated(mart: DataFrame) -> DataFrame:
    """Revenue per category name where names equal up to case and accents merge.

    The mart is first reduced to one row per exact name; the case and accent
    folding then runs over those few rows only.  Each group is named by its
    smallest original name in binary order.
    """
    exact = mart.groupBy("category_name").agg(F.sum(REVENUE).alias("revenue"))
    folded = exact.withColumn("_fold", fold_case_and_accents("category_name"))
    agg = folded.groupBy("_fold").agg(
        F.min("category_name").alias("category_name"),
        F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
    ).drop("_fold")
    return sort_by_measure(agg, "total_revenue", ["category_name"])


def revenue_by(mart: DataFrame, keys: list[str], tie_break: list[str]) -> DataFrame:
    """Line revenue per ``keys``, highest first, ties by ``tie_break``."""
    agg = mart.groupBy(*keys).agg(F.sum(REVENUE).alias("total_revenue"))
    return sort_by_measure(agg, "total_revenue", tie_break)


def revenue_by_product(mart: DataFrame) -> DataFrame:
    return revenue_by(mart, ["product_id", "product_name"], ["product_id"])


REVENUE_BY_PRODUCT_SQL = _mart_sql("""
SELECT product_id, product_name, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS total_revenue
FROM m GROUP BY product_id, product_name ORDER BY total_revenue DESC, product_id
""")


def revenue_by_customer(mart: DataFrame) -> DataFrame:
    return revenue_by(mart, ["user_id", "full_name", "email"], ["user_id"])


REVENUE_BY_CUSTOMER_SQL = _mart_sql("""
SELECT user_id, full_name, email, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS total_revenue
FROM m GROUP BY user_id, full_name, email ORDER BY total_revenue DESC, user_id
""")


def monthly_category_revenue(mart: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per order month and exact category name."""
    return mart.groupBy(month_start("order_date").alias("month"), "category_name").agg(
        F.sum(REVENUE).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


MONTHLY_CATEGORY_REVENUE_SQL = _mart_sql("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_name,
       CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units
FROM m GROUP BY 1, 2
""")


def revenue_changes(mart: DataFrame) -> DataFrame:
    """Why a category's revenue differs from the month before: units sold, prices, new and ended products.

    For a product sold in both months, ``from_units`` is what the change in units
    would have brought at the earlier average price, and ``from_prices`` the rest
    of its change.  ``from_new`` and ``from_ended`` are the revenue of products
    sold in only one of the two months.  The four add up to ``change``.  In the
    first month every product is new.  Months in which the shop sold nothing have
    no rows, and neither do sales without an order date.
    """
    month = month_start("order_date")
    sold = mart.filter(F.col("order_date").isNotNull()).groupBy("category_name", "product_id", month.alias("of")).agg(
        F.sum("quantity").alias("units"), F.sum(REVENUE).cast("decimal(31,2)").alias("revenue"))
    # each month's sales stand once for their own month and once, as the earlier ones, for the next
    nothing, units, revenue = F.lit(0).cast("decimal(31,2)"), F.col("units"), F.col("revenue")
    own = F.struct(F.col("of").alias("month"), units.alias("units"), revenue.alias("revenue"), F.lit(0).cast("long").alias("units_before"), nothing.alias("before"))
    later = F.struct(F.add_months("of", 1).alias("month"), F.lit(0).cast("long").alias("units"), nothing.alias("revenue"), units.alias("units_before"), revenue.alias("before"))
    both = sold.select("category_name", "product_id", F.explode(F.array(own, later)).alias("one")).select("category_name", "product_id", "one.*")
    both = both.groupBy("category_name", "product_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("units", "units_before")], *[F.sum(c).cast("decimal(31,2)").alias(c) for c in ("revenue", "before")])
    now, before = F.col("revenue").cast("double"), F.col("before").cast("double")
    stayed = (F.col("units") > 0) & (F.col("units_before") > 0)
    at_old_price = F.col("units") * before / F.when(stayed, F.col("units_before"))

    def total(where, value):
        return F.sum(F.when(where, value).otherwise(0.0))

    changes = both.groupBy("category_name", "month").agg(
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"), F.sum(F.col("revenue") - F.col("before")).cast("decimal(31,2)").alias("change"),
        total(stayed, at_old_price - before).alias("from_units"), total(stayed, now - at_old_price).alias("from_prices"),
        total(~stayed, now).alias("from_new"), total(~stayed, F.lit(0.0) - before).alias("from_ended"), F.max(F.col("units") != 0).alias("_sold"))
    # the month after the last one has only earlier sales
    any_sold = F.max("_sold").over(Window.partitionBy("month"))
    return changes.withColumn("_any", any_sold).filter("_any").drop("_sold", "_any")


REVENUE_CHANGES_SQL = _mart_sql("""
, s AS (SELECT category_name, product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
               SUM(quantity) AS q, SUM(total_price_per_product) AS r
        FROM m WHERE order_date IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT category_name, product_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, q, r FROM s),
b AS (SELECT category_name, month, COALESCE(s.r, 0) AS r1, COALESCE(p.r, 0) AS r0, COALESCE(s.q > 0 AND p.q > 0, false) AS stayed,
             CAST(s.q AS DOUBLE) / p.q * p.r AS carried
      FROM s FULL JOIN p USING (category_name, product_id, month))
SELECT category_name, month, SUM(r1) AS revenue, SUM(r1 - r0) AS change,
       COALESCE(SUM(carried - r0) FILTER (WHERE stayed), 0) AS from_units, COALESCE(SUM(r1 - carried) FILTER (WHERE stayed), 0) AS from_prices,
       COALESCE(SUM(r1) FILTER (WHERE NOT stayed), 0) AS from_new, COALESCE(SUM(-r0) FILTER (WHERE NOT stayed), 0) AS from_ended
FROM b WHERE month IN (SELECT month FROM s WHERE q <> 0) GROUP BY 1, 2
""")


def loyalty_revenue(mart: DataFrame) -> DataFrame:
    """Revenue, distinct orders and revenue per order for each loyalty status."""
    agg = mart.groupBy("loyalty_status").agg(
        F.countDistinct("order_id").alias("orders"), F.sum(REVENUE).alias("revenue"))
    return agg.withColumn("avg_order_revenue", (F.col("revenue") / F.col("orders")).cast("double"))


LOYALTY_REVENUE_SQL = _mart_sql("""
SELECT loyalty_status, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(total_price_per_product) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_order_revenue
FROM m GROUP BY loyalty_status
""")


def running_daily_revenue(mart: DataFrame) -> DataFrame:
    """Daily revenue and its running total over all earlier days.

    The running sum is a window over one row per calendar day, which stays
    small however many lines there are.
    """
    daily = (mart.filter(F.col("order_date").isNotNull())
             .groupBy(F.to_date("order_date").alias("day")).agg(F.sum(REVENUE).alias("revenue")))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


RUNNING_DAILY_REVENUE_SQL = _mart_sql("""
SELECT day, revenue, CAST(SUM(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,2)) AS running_revenue
FROM (SELECT CAST(order_date AS DATE) AS day, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue
      FROM m WHERE order_date IS NOT NULL GROUP BY 1)
""")


# --- top lists -----------------------------------------------------------------

def top_customers(mart: DataFrame, n: int = 5, grain: str = "line") -> DataFrame:
    """Customers with the highest summed ``order_total``.

    With ``grain="line"`` (the mart's documented report) an order counts once
    per line; ``grain="order"`` first reduces the mart to one row per order.
    """
    rows = mart.select("order_id", "user_id", "full_name", "email", "order_total")
    if grain == "order":
        rows = rows.distinct()
    elif grain != "line":
        raise ValueError("grain must be 'line' or 'order'")
    agg = rows.groupBy("user_id", "full_name", "email").agg(F.sum("order_total").alias("total_spent"))
    return top_k(agg, "total_spent", n, ["user_id"])


TOP_CUSTOMERS_SQL = _mart_sql("""
SELECT user_id, full_name, email, CAST(SUM(order_total) AS DECIMAL(20,2)) AS total_spent
FROM m GROUP BY user_id, full_name, email ORDER BY total_spent DESC, user_id LIMIT 5
""")

TOP_CUSTOMERS_BY_ORDER_SQL = _mart_sql("""
SELECT user_id, full_name, email, CAST(SUM(order_total) AS DECIMAL(20,2)) AS total_spent
FROM (SELECT DISTINCT order_id, user_id, full_name, email, order_total FROM m)
GROUP BY user_id, full_name, email ORDER BY total_spent DESC, user_id LIMIT 5
""")


def top_products(mart: DataFrame, n: int = 10) -> DataFrame:
    """Products with the most units sold; namesake products stay apart."""
    agg = mart.groupBy("product_id", "product_name", "category_name").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"))
    return top_k(agg, "total_sold", n, ["product_id"])


TOP_PRODUCTS_SQL = _mart_sql("""
SELECT product_id, product_name, category_name, CAST(SUM(quantity) AS BIGINT) AS total_sold
FROM m GROUP BY product_id, product_name, category_name ORDER BY total_sold DESC, product_id LIMIT 10
""")


def top_products_per_category(mart: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling products by units within each exact category name."""
    agg = mart.groupBy("category_name", "product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    ranked = top_k_per_group(agg, ["category_name"], "units", n, ["product_id"])
    return ranked.select("category_name", "rank", "product_id", "product_name", "units")


TOP_PRODUCTS_PER_CATEGORY_SQL = _mart_sql("""
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, units FROM (
  SELECT category_name, product_id, product_name, units,
         row_number() OVER (PARTITION BY category_name ORDER BY units DESC, product_id) AS rank
  FROM (SELECT category_name, product_id, product_name, CAST(SUM(quantity) AS BIGINT) AS units
        FROM m GROUP BY 1, 2, 3))
WHERE rank <= 3
""")


def top_customers_per_loyalty(mart: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the most line revenue within each loyalty status."""
    agg = mart.groupBy("loyalty_status", "user_id", "full_name").agg(F.sum(REVENUE).alias("revenue"))
    ranked = top_k_per_group(agg, ["loyalty_status"], "revenue", n, ["user_id"])
    return ranked.select("loyalty_status", "rank", "user_id", "full_name", "revenue")


TOP_CUSTOMERS_PER_LOYALTY_SQL = _mart_sql("""
SELECT loyalty_status, CAST(rank AS INTEGER) AS rank, user_id, full_name, revenue FROM (
  SELECT loyalty_status, user_id, full_name, revenue,
         row_number() OVER (PARTITION BY loyalty_status ORDER BY revenue DESC, user_id) AS rank
  FROM (SELECT loyalty_status, user_id, full_name,
               CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue
        FROM m GROUP BY 1, 2, 3))
WHERE rank <= 3
""")


# --- shares and distributions -------------------------------------------------

def order_status_share(mart: DataFrame, grain: str = "line") -> DataFrame:
    """Count and percentage per exact order status (NULL is a group).

    With ``grain="line"`` mart rows are counted, as the mart's documented
    report does despite the column name; ``grain="order"`` counts distinct
    orders.
    """
    if grain == "line":
        counts = mart.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    elif grain == "order":
        counts = (mart.select("order_id", "order_status").distinct()
                  .groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count")))
    else:
        raise ValueError("grain must be 'line' or 'order'")
    return percent_of_total(counts, "order_count")


ORDER_STATUS_SHARE_SQL = _mart_sql("""
SELECT order_status, COUNT(*) AS order_count,
       CAST(ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (), 5) AS DOUBLE) AS percentage
FROM m GROUP BY order_status
""")

ORDER_STATUS_SHARE_BY_ORDER_SQL = _mart_sql("""
SELECT order_status, COUNT(*) AS order_count,
       CAST(ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (), 5) AS DOUBLE) AS percentage
FROM (SELECT DISTINCT order_id, order_status FROM m) GROUP BY order_status
""")


def basket_size_distribution(mart: DataFrame) -> DataFrame:
    """How many orders have each number of mart lines (repeated lines counting)."""
    per_order = mart.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


BASKET_SIZE_DISTRIBUTION_SQL = _mart_sql("""
SELECT lines, COUNT(*) AS orders FROM (SELECT order_id, COUNT(*) AS lines FROM m GROUP BY order_id)
GROUP BY lines
""")


def cancel_rate_by_product(mart: DataFrame) -> DataFrame:
    """Share of each product's mart lines whose order status is exactly Canceled."""
    agg = mart.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("order_status") == "Canceled", 1).otherwise(0)).cast("bigint").alias("canceled_lines"),
    )
    return agg.withColumn("cancel_rate", F.col("canceled_lines").cast("double") / F.col("lines").cast("double"))


CANCEL_RATE_BY_PRODUCT_SQL = _mart_sql("""
SELECT product_id, COUNT(*) AS lines,
       CAST(SUM(CASE WHEN order_status = 'Canceled' THEN 1 ELSE 0 END) AS BIGINT) AS canceled_lines,
       CAST(SUM(CASE WHEN order_status = 'Canceled' THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM m GROUP BY product_id
""")


# --- customers -----------------------------------------------------------------

def customer_rfm(mart: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Recency (days since the last order), frequency (orders) and monetary value per customer."""
    agg = mart.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(REVENUE).alias("revenue"),
    )
    recency = F.datediff(F.to_date(ntz_literal(as_of)), F.to_date("last_order_date"))
    return agg.select("user_id", "last_order_date", recency.cast("int").alias("recency_days"), "orders", "revenue")


CUSTOMER_RFM_SQL = _mart_sql("""
SELECT user_id, MAX(order_date) AS last_order_date,
       CAST(date_diff('day', CAST(MAX(order_date) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
       COUNT(DISTINCT order_id) AS orders, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue
FROM m GROUP BY user_id
""")


def repeat_purchase_rate(mart: DataFrame) -> DataFrame:
    """Per loyalty status: buyers, buyers with two or more distinct orders, and their share."""
    per_user = mart.groupBy("loyalty_status", "user_id").agg(F.countDistinct("order_id").alias("_orders"))
    agg = per_user.groupBy("loyalty_status").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.when(F.col("_orders") >= 2, 1).otherwise(0)).cast("bigint").alias("repeat_buyers"),
    )
    return agg.withColumn("repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers").cast("double"))


REPEAT_PURCHASE_RATE_SQL = _mart_sql("""
SELECT loyalty_status, COUNT(*) AS buyers,
       CAST(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       CAST(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM (SELECT loyalty_status, user_id, COUNT(DISTINCT order_id) AS n FROM m GROUP BY 1, 2)
GROUP BY loyalty_status
""")


def approx_buyers_per_category(mart: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per category name (HyperLogLog++, mergeable partial sketches)."""
    return mart.groupBy("category_name").agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("buyers_estimate"))


# --- stock -----------------------------------------------------------------------

def stock_coverage(mart: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Products whose stock is below the units sold in the ``days`` before ``as_of``."""
    end = ntz_literal(as_of)
    start = ntz_literal(as_of - dt.timedelta(days=days))
    recent = (mart.filter((F.col("order_date") >= start) & (F.col("order_date") < end))
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_30d")))
    stock = products.select("product_id", "stock_quantity").filter(F.col("stock_quantity").isNotNull())
    return (stock.join(recent, "product_id")
            .filter(F.col("stock_quantity") < F.col("units_30d"))
            .select("product_id", "stock_quantity", "units_30d"))


STOCK_COVERAGE_SQL = _mart_sql("""
SELECT p.product_id, p.stock_quantity, r.units_30d
FROM products p
JOIN (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_30d FROM m
      WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND order_date < TIMESTAMP '2025-01-01 00:00:00'
      GROUP BY product_id) r ON p.product_id = r.product_id
WHERE p.stock_quantity IS NOT NULL AND p.stock_quantity < r.units_30d
""")


# DuckDB statement of revenue_by_category_collated; strip_accents and lower stand in
# for decomposition, mark removal and case folding on these names.
REVENUE_BY_CATEGORY_COLLATED_SQL = _mart_sql("""
SELECT MIN(category_name) AS category_name, CAST(SUM(r) AS DECIMAL(31,2)) AS total_revenue
FROM (SELECT category_name, SUM(total_price_per_product) AS r FROM m GROUP BY category_name)
GROUP BY lower(strip_accents(category_name)) ORDER BY total_revenue DESC, category_name
""")


def stock_days_of_cover(mart: DataFrame, products: DataFrame, as_of: dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """Days of stock left at the recent selling rate, for products sold in the last ``days``.

    ``daily_units`` is the units sold in the ``days`` before ``as_of`` divided by
    ``days``; ``days_of_cover`` is stock over that rate.  Products with no stock
    count are left out.  Sorted by fewest days of cover, then product id.
    """
    end, start = ntz_literal(as_of), ntz_literal(as_of - dt.timedelta(days=days))
    recent = (mart.filter((F.col("order_date") >= start) & (F.col("order_date") < end))
              .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units")))
    stock = products.select("product_id", "stock_quantity").filter(F.col("stock_quantity").isNotNull())
    rate = F.col("units").cast("double") / F.lit(float(days))
    out = stock.join(recent.filter(F.col("units") > 0), "product_id").select(
        "product_id", "stock_quantity", rate.alias("daily_units"),
        (F.col("stock_quantity").cast("double") / rate).alias("days_of_cover"))
    return out.orderBy("days_of_cover", "product_id")


STOCK_DAYS_OF_COVER_SQL = _mart_sql("""
SELECT p.product_id, p.stock_quantity, r.units / 30.0 AS daily_units, p.stock_quantity / (r.units / 30.0) AS days_of_cover
FROM products p
JOIN (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM m
      WHERE order_date >= TIMESTAMP '2024-12-02 00:00:00' AND order_date < TIMESTAMP '2025-01-01 00:00:00'
      GROUP BY product_id) r ON p.product_id = r.product_id
WHERE p.stock_quantity IS NOT NULL AND r.units > 0
""")


# --- cube --------------------------------------------------------------------

CUBE_DIMENSIONS = ("month", "category_name", "loyalty_status", "order_status")


def sales_cube(mart: DataFrame) -> DataFrame:
    """Revenue, units, orders and buyers for every combination of the four dimensions.

    ``grouped_by`` names the dimensions of a row; the others are NULL in it, while a
    NULL within a combination is a value of its own.  An order counts once in each
    row even if its lines are in several categories: it is marked on one of its
    categories, and rows that do not tell categories apart count the marks.  So
    orders add up, and only buyers have to be told apart in every combination.
    """
    dims, one = list(CUBE_DIMENSIONS), F.lit(1)
    lines = mart.withColumn("month", month_start("order_date")).groupBy(*dims, "order_id", "user_id").agg(
        F.sum(REVENUE).alias("revenue"), F.sum("quantity").alias("units"))
    mark = F.row_number().over(Window.partitionBy("order_id").orderBy("category_name")) == 1
    lines = lines.withColumn("marked", mark.cast("int"))
    lines = lines.checkpoint()  # read once for the sums and once for the buyers
    chosen = [list(c) for n in range(len(dims) + 1) for c in combinations(dims, n)]
    orders = F.when(F.grouping("category_name") == 0, F.count(one)).otherwise(F.sum("marked"))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    sums = lines.groupingSets(chosen, *dims).agg(
        names.alias("grouped_by"), F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), orders.alias("orders"))
    # each buyer's combinations are told apart within the buyer, so only one row per line is shuffled
    seen = [F.collect_set(F.struct(F.lit(",".join(c)).alias("grouped_by"), *[F.when(F.lit(d in c), F.col(d)).alias(d) for d in dims])) for c in chosen]
    buyers = lines.select("user_id", *dims).repartition("user_id").groupBy("user_id").agg(F.concat(*seen).alias("seen")).select(F.explode("seen").alias("one")).select("one.*")
    buyers = buyers.groupBy("grouped_by", *dims).agg(F.count(one).alias("buyers"))
    return sums.unionByName(buyers, allowMissingColumns=True).groupBy("grouped_by", *dims).agg(
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"), F.sum("units").alias("units"), F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers"))


SALES_CUBE_SQL = _mart_sql("""
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(category_name) = 0 THEN 'category_name' END,
                 CASE WHEN GROUPING(loyalty_status) = 0 THEN 'loyalty_status' END,
                 CASE WHEN GROUPING(order_status) = 0 THEN 'order_status' END) AS grouped_by,
       month, category_name, loyalty_status, order_status, CAST(SUM(total_price_per_product) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT user_id) AS buyers
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM m)
GROUP BY CUBE (month, category_name, loyalty_status, order_status)
""")
