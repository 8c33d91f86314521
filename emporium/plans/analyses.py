"""Business questions over the gold tables.

Top-k questions sort and limit, which Spark runs as a per-partition top-k and
one small merge.  Questions with several distinct counts first reduce the
fact to one row per order and group, so no count needs Spark's expansion of
every fact row per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.exact import exact_avg, exact_diff_of_means, exact_ratio, money, percent

# Upper bounds (inclusive, in days) and labels of the delivery-time buckets;
# anything above the last bound is '06. 30+ days'.
DELIVERY_BUCKETS = ((5, "01. 0-5 days"), (10, "02. 6-10 days"), (15, "03. 11-15 days"),
                    (20, "04. 16-20 days"), (30, "05. 21-30 days"))
LAST_BUCKET = "06. 30+ days"


def delivery_bucket(days: Column) -> Column:
    """Bucket label of a whole number of delivery days; negatives fall in the
    first bucket.  NULL days give NULL."""
    expr = None
    for bound, label in DELIVERY_BUCKETS:
        expr = F.when(days <= bound, label) if expr is None else expr.when(days <= bound, label)
    return F.when(days.isNull(), F.lit(None)).otherwise(expr.otherwise(LAST_BUCKET))


def category_revenue(fact: DataFrame, products: DataFrame, k: int = 15) -> DataFrame:
    """Top `k` product categories by revenue, with distinct orders, mean item
    price and mean (item-weighted) review.  A fact row without a product row
    drops out."""
    p = products.select("product_key", "product_category")
    g = fact.join(p, "product_key", "inner").groupBy("product_category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money(F.sum("price"), 12).alias("total_revenue"),
        exact_avg(F.col("price"), 10, 2).alias("avg_price"),
        exact_avg(F.col("review_score"), 3, 2).alias("avg_review"))
    return g.orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("product_category")).limit(k)


def monthly_sales(fact_with_dates: DataFrame) -> DataFrame:
    """Orders, revenue and mean item price per calendar month with sales."""
    return (fact_with_dates.groupBy("year", "month", "month_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money(F.sum("price"), 12).alias("total_revenue"),
        exact_avg(F.col("price"), 10, 2).alias("avg_item_price"))
        .orderBy("year", "month"))


def segment_value(customers: DataFrame, k: int = 20) -> DataFrame:
    """Top `k` (segment, state) pairs by the unweighted mean of customers'
    average order values, among customers with orders."""
    g = customers.where(F.col("total_orders") > 0).groupBy("customer_segment", "customer_state").agg(
        F.count_distinct("customer_key").alias("customer_count"),
        exact_avg(F.col("avg_order_value"), 10, 2).alias("avg_order_value"),
        exact_avg(F.col("lifetime_value"), 10, 2).alias("avg_lifetime_value"),
        exact_avg(F.col("avg_review_score"), 3, 2).alias("avg_review"))
    return g.orderBy(F.desc_nulls_first("avg_order_value"), F.asc_nulls_last("customer_segment"),
                     F.asc_nulls_last("customer_state")).limit(k)


def delivery_vs_review(fact: DataFrame) -> DataFrame:
    """Per delivery-time bucket of delivered, scored fact rows: distinct
    orders, item-weighted mean review and mean delivery days."""
    rows = fact.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull()
                      & F.col("review_score").isNotNull())
    return (rows.withColumn("delivery_bucket", delivery_bucket(F.col("delivery_days")))
            .groupBy("delivery_bucket").agg(
                F.count_distinct("order_id").alias("total_orders"),
                exact_avg(F.col("review_score"), 3, 2).alias("avg_review_score"),
                exact_avg(F.col("delivery_days"), 5, 1).alias("avg_delivery_days"))
            .orderBy("delivery_bucket"))


def top_sellers(sellers: DataFrame, k: int = 25) -> DataFrame:
    """Top `k` sellers with orders by total revenue alone, ties by seller_key."""
    return (sellers.where(F.col("total_orders") > 0)
            .select("seller_key", "seller_city", "seller_state", "seller_tier", "total_orders",
                    money(F.col("total_revenue"), 12).alias("total_revenue"),
                    "avg_review_score", "total_items_sold")
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("seller_key")).limit(k))


def monthly_on_time_rate(fact_with_dates: DataFrame) -> DataFrame:
    """Per purchase month, delivered orders, those delivered by the estimate,
    and the on-time percentage."""
    per_order = (fact_with_dates.where(F.col("order_status") == "delivered")
                 .groupBy("year_month", "order_id")
                 .agg(F.bool_or("is_delivered_on_time").alias("on_time")))
    return (per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("on_time")).alias("on_time_orders"))
        .withColumn("on_time_rate_pct", percent(F.col("on_time_orders"), F.col("total_orders")))
        .orderBy("year_month"))


def late_delivery_review_penalty(orders_enriched: DataFrame) -> DataFrame:
    """Mean order review of delivered orders that came on time, under ten
    days late, or ten or more days late, with each group's gap to on time.

    All three groups come out of one global aggregate of conditional sums, so
    the gap needs neither a join nor a window."""
    rows = orders_enriched.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull() & F.col("avg_review_score").isNotNull())
    group = (F.when(F.col("is_delivered_on_time"), "on_time")
             .when(F.col("delivery_vs_estimate_days") <= -10, "late_10_plus_days")
             .otherwise("late_under_10_days"))
    names = ("on_time", "late_under_10_days", "late_10_plus_days")
    aggs = []
    for i, name in enumerate(names):
        score = F.when(group == name, F.col("avg_review_score"))
        aggs += [F.sum(score).alias(f"s{i}"), F.count(score).alias(f"n{i}")]
    totals = rows.agg(*aggs)
    out = []
    for i, name in enumerate(names):
        s, n = F.col(f"s{i}"), F.col(f"n{i}")
        gap = F.lit(0).cast("decimal(3,2)") if i == 0 else \
            exact_diff_of_means(s, n, F.col("s0"), F.col("n0"), 3, 2)
        out.append(F.struct(F.lit(name).alias("lateness_group"), n.alias("orders"),
                            exact_ratio(s, n, 3, 2).alias("avg_review_score"),
                            F.when(F.col("n0") > 0, gap).cast("decimal(3,2)").alias("review_gap")))
    return totals.select(F.inline(F.array(*out))).where(F.col("orders") > 0)


def repeat_customer_order_value_uplift(customers: DataFrame) -> DataFrame:
    """Mean of customers' average order values for one-time and for repeat
    (repeat or loyal) customers, and the percentage uplift of repeat over one-time."""
    rows = customers.where(F.col("total_orders") > 0)
    one = F.when(F.col("customer_segment") == "One-Time", F.col("avg_order_value"))
    rep = F.when(F.col("customer_segment").isin("Repeat", "Loyal"), F.col("avg_order_value"))
    t = rows.agg(F.sum(one).alias("s1"), F.count(one).alias("n1"),
                 F.sum(rep).alias("s2"), F.count(rep).alias("n2"))
    s1, n1, s2, n2 = (F.col(c) for c in ("s1", "n1", "s2", "n2"))
    # 100 * (s2/n2 - s1/n1) / (s1/n1) = 100 * (s2*n1 - s1*n2) / (s1*n2)
    d6 = "decimal(38,6)"
    uplift = exact_ratio((s2.cast(d6) * n1 - s1.cast(d6) * n2) * 100, s1.cast(d6) * n2, 7, 2)
    return t.select(
        n1.alias("one_time_customers"), n2.alias("repeat_customers"),
        exact_ratio(s1, n1, 10, 2).alias("one_time_avg_order_value"),
        exact_ratio(s2, n2, 10, 2).alias("repeat_avg_order_value"),
        F.when((n1 > 0) & (n2 > 0), uplift).alias("uplift_pct"))


def delivery_satisfaction_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state, delivered orders: distinct orders, mean delivery
    days, mean review and on-time percentage.  A fact row without a customer
    row falls in the NULL state."""
    c = customers.select("customer_key", "customer_state")
    rows = fact.where(F.col("order_status") == "delivered").join(c, "customer_key", "left")
    per_order = rows.groupBy("customer_state", "order_id").agg(
        F.sum("delivery_days").alias("s_days"), F.count("delivery_days").alias("n_days"),
        F.sum("review_score").alias("s_rev"), F.count("review_score").alias("n_rev"),
        F.bool_or("is_delivered_on_time").alias("on_time"))
    g = per_order.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("s_days").alias("s_days"), F.sum("n_days").alias("n_days"),
        F.sum("s_rev").alias("s_rev"), F.sum("n_rev").alias("n_rev"),
        F.count_if(F.col("on_time")).alias("on_time_orders"))
    return g.select(
        "customer_state", "total_orders",
        exact_ratio(F.col("s_days"), F.col("n_days"), 5, 1).alias("avg_delivery_days"),
        exact_ratio(F.col("s_rev"), F.col("n_rev"), 3, 2).alias("avg_review_score"),
        percent(F.col("on_time_orders"), F.col("total_orders")).alias("on_time_rate_pct"))


def top_decile_seller_revenue_share(sellers: DataFrame) -> DataFrame:
    """Share of all seller revenue earned by the top tenth (rounded up) of
    sellers with revenue, ranked by revenue, ties by seller_key.

    Sellers are numbered in revenue order without gathering them in one task
    (see operators.ranking); the top tenth is then a filter on the number.
    """
    from emporium.operators.ranking import with_position

    earning = sellers.where(F.col("total_revenue") > 0).select("seller_key", "total_revenue")
    ranked, n = with_position(earning, [F.desc("total_revenue"), F.asc("seller_key")])
    k = -(-n // 10)
    revenue = F.col("total_revenue")
    t = ranked.agg(F.count(F.lit(1)).alias("seller_count"),
                   F.sum(F.when(F.col("position") <= k, revenue)).cast("decimal(20,2)").alias("top_revenue"),
                   F.sum(revenue).cast("decimal(20,2)").alias("total_revenue"))
    return t.select("seller_count", F.lit(k).cast("long").alias("top_seller_count"), "top_revenue",
                    "total_revenue", percent(F.col("top_revenue"), F.col("total_revenue")).alias("top_share_pct"))


def seller_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per seller key (NULL is a group), over delivered fact rows: distinct
    delivered orders, those delivered by the estimate and their percentage,
    and the item-weighted mean delivery days and review score.

    Rows are first reduced to one per (seller, order), so a seller holding a
    large share of the items is combined map-side and no distinct count
    expands the fact rows.
    """
    per_order = (fact.where(F.col("order_status") == "delivered")
                 .groupBy("seller_key", "order_id").agg(
                     F.sum("delivery_days").alias("s_days"), F.count("delivery_days").alias("n_days"),
                     F.sum("review_score").alias("s_rev"), F.count("review_score").alias("n_rev"),
                     F.bool_or("is_delivered_on_time").alias("on_time")))
    g = per_order.groupBy("seller_key").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("on_time")).alias("on_time_orders"),
        *[F.sum(c).alias(c) for c in ("s_days", "n_days", "s_rev", "n_rev")])
    return g.select(
        "seller_key", "delivered_orders", "on_time_orders",
        percent(F.col("on_time_orders"), F.col("delivered_orders")).alias("on_time_rate_pct"),
        exact_ratio(F.col("s_days"), F.col("n_days"), 5, 1).alias("avg_delivery_days"),
        exact_ratio(F.col("s_rev"), F.col("n_rev"), 3, 2).alias("avg_review_score"))


def payment_mix_by_month(orders_with_dates: DataFrame) -> DataFrame:
    """Per purchase month and primary payment type (NULL is a group) of the
    enriched orders in the calendar: distinct orders, total paid, and that
    total's share of the month's total paid as a percentage.

    The month totals come from a second aggregation of the same per-group
    rows, joined back on the month; both sides are a few rows per month.
    """
    g = orders_with_dates.groupBy("year_month", "primary_payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_payment_value").cast("decimal(20,2)").alias("total_payment_value"))
    months = g.groupBy("year_month").agg(F.sum("total_payment_value").alias("_month_total"))
    return (g.join(months, "year_month", "inner")
            .select("year_month", "primary_payment_type", "orders", "total_payment_value",
                    percent(F.col("total_payment_value"), F.col("_month_total"), 20, 2).alias("payment_share_pct"))
            .orderBy("year_month", F.asc_nulls_last("primary_payment_type")))
