"""Analytical reports over the order lines and the sales star.

Reports marked "over the fact" read ``fact_sales`` rows (history fan-out included, as
the star holds them).  Reports over "current lines" read ``latest_order_lines``, one
row per order line in its latest version.  All aggregations are Spark aggregates with
map-side partial aggregation; windows run only over already-aggregated (small) data
or are partitioned by a key whose groups are bounded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.text import epoch_micros, year_month
from lodestar.operators.joins import left_lookup
from lodestar.operators.shares import shares
from lodestar.operators.ranking import global_rank, ntile_from_rank
from lodestar.plans import star
from lodestar.plans.lines import latest_order_lines

Sources = Mapping[str, DataFrame]

MONEY = "decimal(38,6)"


def _lines_with_header(src: Sources, header_cols: tuple[str, ...]) -> DataFrame:
    """Current lines inner-joined to their header (lines without header dropped)."""
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), *header_cols)
    lines = latest_order_lines(src)
    return lines.join(header, lines["SalesOrderID"] == header["h_order"], "inner").drop("h_order")


# --------------------------------------------------------------------------- baskets


def product_basket_pairs(src: Sources, min_baskets: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` orders.

    A basket is the set of distinct products of one order.  A pair can only reach
    the threshold when both products do, so baskets are first reduced to frequent
    products (exact pruning), and pairs are formed only inside each basket.  A task
    gets a bounded share of the baskets, because it holds their products and pairs.
    """
    tasks = shares(src["order_detail"])
    baskets = src["order_detail"].select(
        F.col("SalesOrderID").alias("basket"), F.col("ProductID").alias("item")
    ).repartition(tasks, "basket").distinct()
    item_counts = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("item_baskets"))
    frequent = item_counts.where(F.col("item_baskets") >= min_baskets)
    kept = baskets.join(frequent.select("item"), "item", "left_semi").repartition(tasks, "basket")
    a = kept.select(F.col("basket"), F.col("item").alias("product_a"))
    b = kept.select(F.col("basket").alias("basket_b"), F.col("item").alias("product_b"))
    pairs = (
        a.join(b, (F.col("basket") == F.col("basket_b")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_baskets)
    )
    total = baskets.select("basket").distinct().count()
    ca = frequent.select(F.col("item").alias("ia"), F.col("item_baskets").alias("baskets_a"))
    cb = frequent.select(F.col("item").alias("ib"), F.col("item_baskets").alias("baskets_b"))
    out = left_lookup(pairs, ca, "product_a", "ia")
    out = left_lookup(out, cb, "product_b", "ib")
    return out.select(
        "product_a",
        "product_b",
        "together",
        "baskets_a",
        (F.col("together") / F.col("baskets_a")).cast("double").alias("confidence_a_to_b"),
        (F.col("together").cast("double") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )


# --------------------------------------------------------------------------- customers


def customer_repeat_gap(src: Sources) -> DataFrame:
    """Mean and largest gap in days between consecutive orders of repeat customers.

    The mean gap telescopes to (last - first) / (orders - 1).  The largest gap is
    found in two levels so that a customer with a huge share of all orders is not
    handled by one task: gaps inside each (customer, month) slice, then the gaps
    across slice boundaries from one summary row per slice.
    """
    orders = src["order_header"].where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", F.col("OrderDate").alias("ts"), year_month("OrderDate").alias("slice")
    )
    micros = epoch_micros("ts")
    w = Window.partitionBy("CustomerID", "slice").orderBy("ts")
    inner = orders.withColumn("gap", micros - F.lag(micros).over(w)).groupBy("CustomerID", "slice").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.max("gap").alias("inner_gap"),
    )
    ws = Window.partitionBy("CustomerID").orderBy("slice")
    slices = inner.withColumn("cross_gap", epoch_micros("first") - F.lag(epoch_micros("last")).over(ws))
    per_customer = slices.groupBy("CustomerID").agg(
        F.sum("n").alias("orders"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    )
    return per_customer.where(F.col("orders") >= 2).select(
        "CustomerID",
        F.col("orders").cast("bigint").alias("orders"),
        ((epoch_micros("last") - epoch_micros("first")) / 1e6 / 86400.0 / (F.col("orders") - 1)).alias("avg_gap_days"),
        (F.col("max_gap") / 1e6 / 86400.0).alias("max_gap_days"),
    )


def customer_lifetime_value(src: Sources) -> DataFrame:
    """First and last order, order count, revenue and average order value per customer
    over current lines with a header."""
    lines = _lines_with_header(src, ("OrderDate", "CustomerID")).where(F.col("CustomerID").isNotNull())
    per = lines.groupBy("CustomerID").agg(
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
        F.countDistinct("SalesOrderID").alias("orders"),
        F.sum("LineTotal").cast(MONEY).alias("revenue"),
    )
    return per.select(
        "CustomerID",
        "first_order",
        "last_order",
        "orders",
        "revenue",
        F.round(F.col("revenue") / F.col("orders").cast("decimal(20,0)"), 6).cast(MONEY).alias("avg_order_value"),
    )


def customer_rfm_segments(src: Sources, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 is best) and their 3-digit segment.

    Each score is NTILE(5) over all customers, computed with a distributed global
    rank instead of one unpartitioned window.
    """
    clv = customer_lifetime_value(src)
    base = clv.select(
        "CustomerID",
        F.floor(
            (epoch_micros(F.lit(as_of).cast("timestamp_ntz")) - epoch_micros("last_order")) / 86_400_000_000
        ).cast("int").alias("recency_days"),
        "orders",
        "revenue",
    )
    base = base.checkpoint()  # one narrow row per customer, counted and sorted below
    total = F.lit(base.count())
    ranked = global_rank(base, [F.col("recency_days").desc(), F.col("CustomerID").asc()], "r0")
    ranked = global_rank(ranked, [F.col("orders").asc(), F.col("CustomerID").asc()], "f0")
    ranked = global_rank(ranked, [F.col("revenue").asc(), F.col("CustomerID").asc()], "m0")
    scored = ranked.select(
        "CustomerID",
        "recency_days",
        "orders",
        "revenue",
        ntile_from_rank(F.col("r0"), total, 5).alias("r_score"),
        ntile_from_rank(F.col("f0"), total, 5).alias("f_score"),
        ntile_from_rank(F.col("m0"), total, 5).alias("m_score"),
    )
    return scored.withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def customer_cohort_retention(src: Sources) -> DataFrame:
    """Of the customers first buying in a month, how many buy again n months later."""
    has_lines = src["order_detail"].select(F.col("SalesOrderID").alias("d_order")).distinct()
    orders = (
        src["order_header"]
        .where(F.col("CustomerID").isNotNull())
        .join(has_lines, F.col("SalesOrderID") == F.col("d_order"), "left_semi")
        .select("CustomerID", (F.year("OrderDate") * 12 + F.month("OrderDate") - 1).alias("m"))
    )
    active = orders.distinct()
    cohorts = active.groupBy("CustomerID").agg(F.min("m").alias("cohort"))
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohorts, "CustomerID")
    cells = joined.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    out = cells.join(cohort_sizes, "cohort")
    return out.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customers_without_orders(src: Sources) -> DataFrame:
    """Customers whose id appears on no order header."""
    ordered = src["order_header"].select(F.col("CustomerID").alias("o_customer")).distinct()
    return (
        src["sales_customer"]
        .join(ordered, F.col("CustomerID") == F.col("o_customer"), "left_anti")
        .select("CustomerID", "PersonID", "AccountNumber")
    )


def products_never_sold(src: Sources) -> DataFrame:
    """Catalogue products that appear on no order line.  Line product ids are reduced
    to their distinct set (map-side) before the anti join."""
    sold = src["order_detail"].select(F.col("ProductID").alias("sold_id")).distinct()
    return (
        src["product"]
        .join(sold, F.col("ProductID") == F.col("sold_id"), "left_anti")
        .select("ProductID", "Name", "SellEndDate")
    )


# --------------------------------------------------------------------------- lines


def territory_sales_share(src: Sources) -> DataFrame:
    """Each territory's revenue share of its continent and of the total."""
    lines = _lines_with_header(src, ("TerritoryID",))
    terr = src["sales_territory"].select(F.col("TerritoryID").alias("t_id"), F.col("Group").alias("continent"))
    per = (
        lines.groupBy("TerritoryID")
        .agg(F.sum("LineTotal").cast(MONEY).alias("revenue"))
        .join(terr, F.col("TerritoryID") == F.col("t_id"), "inner")
    )
    # At most one row per territory from here on.
    cont = Window.partitionBy("continent")
    everything = Window.partitionBy()
    return per.select(
        "TerritoryID",
        "continent",
        "revenue",
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(cont).cast("double")).alias("continent_share"),
        F.try_divide(F.col("revenue").cast("double"), F.sum("revenue").over(everything).cast("double")).alias("total_share"),
    )


def discount_impact(src: Sources) -> DataFrame:
    """Gross and net revenue and the discount given, per special offer."""
    lines = latest_order_lines(src)
    per = lines.groupBy("SpecialOfferID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQty").cast("bigint").alias("quantity"),
        F.sum(F.col("OrderQty").cast("decimal(10,0)") * F.col("UnitPrice")).cast(MONEY).alias("gross"),
        F.sum("LineTotal").cast(MONEY).alias("net"),
    )
    return per.withColumn("discount", (F.col("gross") - F.col("net")).cast(MONEY))


def product_price_history(src: Sources) -> DataFrame:
    """Prices each product sold at, per order month, next to its list price."""
    lines = _lines_with_header(src, ("OrderDate",))
    per = lines.groupBy("ProductID", year_month("OrderDate").alias("order_month")).agg(
        F.min("UnitPrice").alias("min_price"),
        F.max("UnitPrice").alias("max_price"),
        F.countDistinct("UnitPrice").alias("distinct_prices"),
    )
    prices = src["product"].select(F.col("ProductID").alias("p_id"), F.col("ListPrice").alias("list_price"))
    return left_lookup(per, prices, "ProductID", "p_id").drop("p_id")


def order_size_distribution(src: Sources) -> DataFrame:
    """How many orders have n distinct lines, split by online and reseller orders."""
    sizes = src["order_detail"].groupBy(F.col("SalesOrderID").alias("d_order")).agg(
        F.countDistinct("SalesOrderDetailID").alias("line_count")
    )
    header = src["order_header"].select("SalesOrderID", F.col("OnlineOrderFlag").alias("online"))
    joined = header.join(sizes, F.col("SalesOrderID") == F.col("d_order"), "left")
    return joined.groupBy("online", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def salesperson_quota_attainment(src: Sources, first_year: int = 2021, last_year: int = 2024) -> DataFrame:
    """Each salesperson's yearly revenue against their sales quota."""
    lines = _lines_with_header(src, ("OrderDate", "SalesPersonID")).where(F.col("SalesPersonID").isNotNull())
    revenue = lines.groupBy(
        F.col("SalesPersonID").alias("r_id"), F.year("OrderDate").alias("r_year")
    ).agg(F.sum("LineTotal").cast(MONEY).alias("r_revenue"))
    people = src["salesperson"].select(
        "BusinessEntityID",
        F.col("SalesQuota").alias("quota"),
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("order_year"),
    )
    joined = people.join(
        revenue,
        (F.col("BusinessEntityID") == F.col("r_id")) & (F.col("order_year") == F.col("r_year")),
        "left",
    )
    revenue_col = F.coalesce("r_revenue", F.lit(0).cast(MONEY)).cast(MONEY)
    return joined.select(
        "BusinessEntityID",
        F.col("order_year").cast("int").alias("order_year"),
        revenue_col.alias("revenue"),
        "quota",
        F.when(F.col("quota").isNull() | (F.col("quota") == 0), F.lit(None)).otherwise(
            revenue_col.cast("double") / F.col("quota").cast("double")
        ).cast("double").alias("attainment"),
    )


def late_line_report(src: Sources, late_days: int = 30) -> DataFrame:
    """Per order month, how many line rows were modified more than ``late_days`` after
    the order date."""
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), "OrderDate")
    lines = left_lookup(src["order_detail"].select("SalesOrderID", "ModifiedDate"), header, "SalesOrderID", "h_order", broadcast=False)
    late = F.coalesce(F.col("ModifiedDate") > F.col("OrderDate") + F.expr(f"INTERVAL {int(late_days)} DAYS"), F.lit(False))
    per = lines.groupBy(year_month("OrderDate").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(late.cast("bigint")).alias("late_rows"),
    )
    return per.withColumn(
        "late_share",
        F.when(F.col("line_rows") > 0, F.col("late_rows") / F.col("line_rows")).otherwise(F.lit(0.0)).cast("double"),
    )


# --------------------------------------------------------------------------- fact


def _fact(src: Sources) -> DataFrame:
    return star.fact_sales(src)


def sales_by_territory_month(src: Sources) -> DataFrame:
    """Fact revenue and quantity per territory and order month, with names."""
    per = _fact(src).groupBy("territory_id", year_month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total_value").cast(MONEY).alias("revenue"),
    )
    terr = star.dim_territory(src).select(F.col("territory_id").alias("t_id"), "territory", "continent")
    out = left_lookup(per, terr, "territory_id", "t_id")
    return out.select("territory_id", "order_month", "territory", "continent", "fact_rows", "quantity", "revenue")


def sales_by_category(src: Sources) -> DataFrame:
    """Fact revenue, quantity and distinct orders per product category and subcategory.

    A task remembers its orders while it counts them, so it gets a bounded share of the lines."""
    lines = src["order_detail"].select("SalesOrderID", "ProductID", "LineTotal", "OrderQty")
    return star.fact_sales_from_lines(src, lines.repartition(shares(lines), "SalesOrderID")).groupBy("product_category_id", "product_subcategory_id").agg(
        F.sum("total_value").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.countDistinct("order_id").alias("orders"),
    )


def top_products_by_revenue(src: Sources, top: int = 10) -> DataFrame:
    """The ``top`` highest-revenue products of each order year (ties: smaller id)."""
    per = (
        _fact(src)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_id")
        .agg(F.sum("total_value").cast(MONEY).alias("revenue"))
    )
    w = Window.partitionBy("order_year").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = star.dim_product(src).select(F.col("product_id").alias("p_id"), "product")
    out = left_lookup(ranked, names, "product_id", "p_id")
    return out.select(F.col("order_year").cast("int"), F.col("rank").cast("int"), "product_id", "product", "revenue")


def salesperson_performance(src: Sources) -> DataFrame:
    """Salespeople ranked by yearly fact revenue (ties share a rank), with order counts."""
    per = (
        _fact(src)
        .where((F.col("employee_id") != 0) & F.col("order_date").isNotNull())
        .groupBy("employee_id", F.year("order_date").alias("order_year"))
        .agg(F.sum("total_value").cast(MONEY).alias("revenue"), F.countDistinct("order_id").alias("orders"))
    )
    w = Window.partitionBy("order_year").orderBy(F.col("revenue").desc())
    ranked = per.withColumn("rank", F.rank().over(w))
    names = (
        star.dim_employee(src)
        .where(F.col("employee_id").isNotNull())
        .select(F.col("employee_id").alias("e_id"), F.col("full_name").alias("name"))
    )
    out = left_lookup(ranked, names, "employee_id", "e_id")
    return out.select("employee_id", F.col("order_year").cast("int"), "name", "revenue", "orders", F.col("rank").cast("int"))


def monthly_revenue_running_total(src: Sources) -> DataFrame:
    """Monthly fact revenue and the running total within each year."""
    per = (
        _fact(src)
        .where(F.col("order_date").isNotNull())
        .groupBy(year_month("order_date").alias("order_month"))
        .agg(F.sum("total_value").cast(MONEY).alias("revenue"))
    )
    w = Window.partitionBy(F.substring("order_month", 1, 4)).orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per.withColumn("year_to_date", F.sum("revenue").over(w).cast(MONEY))


def yoy_growth_by_territory(src: Sources) -> DataFrame:
    """Year-over-year fact revenue growth per territory."""
    per = (
        _fact(src)
        .where(F.col("order_date").isNotNull() & F.col("territory_id").isNotNull())
        .groupBy("territory_id", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("total_value").cast(MONEY).alias("revenue"))
    )
    prev = per.select(
        F.col("territory_id").alias("p_territory"),
        (F.col("order_year") + 1).alias("p_year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = per.join(
        prev,
        (F.col("territory_id") == F.col("p_territory")) & (F.col("order_year") == F.col("p_year")),
        "left",
    )
    return joined.select(
        "territory_id",
        "order_year",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(None)).otherwise(
            (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double")
        ).cast("double").alias("growth"),
    )


def department_shift_sales(src: Sources) -> DataFrame:
    """Fact rows and revenue per department and shift key, with their names."""
    per = _fact(src).groupBy("department_id", "shift_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_value").cast(MONEY).alias("revenue")
    )
    dept = star.dim_department(src).select(F.col("department_id").alias("d_id"), "department")
    shift = star.dim_shift(src).select(F.col("shift_id").alias("s_id"), "shift")
    out = left_lookup(left_lookup(per, dept, "department_id", "d_id"), shift, "shift_id", "s_id")
    return out.select("department_id", "shift_id", "department", "shift", "fact_rows", "revenue")


def channel_profit(src: Sources) -> DataFrame:
    """Gross profit per sales channel, month and product category, from the unit cost in
    force on the order date (of several, the one that began last).

    A cost depends on product, channel and date alone.  Lines are added up by these first,
    so the costs meet far fewer rows than there are lines, also for a very frequent product.
    Revenue of lines without a unit cost is shown apart.
    """
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), "OnlineOrderFlag", "OrderDate")
    lines = latest_order_lines(src).select("SalesOrderID", "ProductID", "OrderQty", "LineTotal")
    sales = lines.join(header, F.col("SalesOrderID") == F.col("h_order")).groupBy("ProductID", "OnlineOrderFlag", "OrderDate")
    sales = sales.agg(F.sum("OrderQty").alias("quantity"), F.sum("LineTotal").alias("total"))
    costs = src["product_cost"].select(
        F.col("ProductID").alias("c_product"), F.col("OnlineOrderFlag").alias("c_online"), F.col("StartDate").alias("c_start"), "EndDate", "UnitCost"
    )
    in_force = (F.col("c_start") <= F.col("OrderDate")) & (F.col("EndDate").isNull() | (F.col("OrderDate") < F.col("EndDate") + F.expr("INTERVAL 1 DAY")))
    costed = sales.join(costs, (F.col("ProductID") == F.col("c_product")) & (F.col("OnlineOrderFlag") == F.col("c_online")) & in_force, "left")
    costed = costed.groupBy("ProductID", "OnlineOrderFlag", "OrderDate", "quantity", "total").agg(F.max(F.struct("c_start", "UnitCost")).alias("last"))
    costed = left_lookup(costed, star.product_keys(src), "ProductID", "prod_id").withColumn("unit_cost", F.col("last.UnitCost"))

    def total(value: F.Column, counts: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(counts, value)), F.lit(0)).cast(MONEY)

    has_cost = F.col("unit_cost").isNotNull()
    found = costed.groupBy("OnlineOrderFlag", year_month("OrderDate").alias("order_month"), F.col("sub_category").alias("product_category_id")).agg(
        total(F.col("total"), has_cost).alias("revenue"),
        total(F.col("quantity") * F.col("unit_cost"), has_cost).alias("cost"),
        total(F.col("total"), ~has_cost).alias("uncosted_revenue"),
    )
    profit = (F.col("revenue") - F.col("cost")).cast(MONEY)
    margin = F.when(F.col("revenue") != 0, profit.cast("double") / F.col("revenue").cast("double"))
    keys = ("OnlineOrderFlag", "order_month", "product_category_id")
    return found.select(*keys, "revenue", "cost", profit.alias("profit"), margin.alias("margin"), "uncosted_revenue")


def product_purchase_paths(src: Sources, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or three products that at least ``min_share`` of all customers
    bought in this order, each at a later time than the one before.

    A path is at most as frequent as its parts.  So only frequent products are combined to
    pairs, and only pairs that are frequent are extended to paths of three.
    """
    header = src["order_header"].select(F.col("SalesOrderID").alias("h_order"), "CustomerID", "OrderDate")
    lines = latest_order_lines(src).select("SalesOrderID", "ProductID")
    bought = lines.join(header, F.col("SalesOrderID") == F.col("h_order")).groupBy("CustomerID", "ProductID")
    bought = bought.agg(F.sort_array(F.collect_set("OrderDate")).alias("dates")).checkpoint()
    everyone = bought.select("CustomerID").distinct().count()
    least = min_share * everyone - 1e-9

    def frequent(rows: DataFrame, *path: str) -> DataFrame:
        return rows.groupBy(*path).agg(F.count("*").alias("customers")).where(F.col("customers") >= least)

    bought = bought.join(frequent(bought, "ProductID").select("ProductID"), "ProductID", "left_semi")
    first = bought.select("CustomerID", F.col("ProductID").alias("product_1"), F.element_at("dates", 1).alias("since"))
    second = bought.select("CustomerID", F.col("ProductID").alias("product_2"), "dates")
    # The earliest time at which the second product was bought after the first.
    then = F.get(F.filter("dates", lambda d: d > F.col("since")), F.lit(0))
    pairs = first.join(second, "CustomerID").where(F.element_at("dates", -1) > F.col("since")).select("CustomerID", "product_1", "product_2", then.alias("then"))
    two = frequent(pairs, "product_1", "product_2").checkpoint()

    pairs = pairs.join(two.drop("customers"), ["product_1", "product_2"], "left_semi")
    third = bought.select("CustomerID", F.col("ProductID").alias("product_3"), F.element_at("dates", -1).alias("until"))
    three = pairs.join(third, "CustomerID").where("until > then")
    three = three.join(two.select(F.col("product_1").alias("product_2"), F.col("product_2").alias("product_3")), ["product_2", "product_3"], "left_semi")
    paths = two.withColumn("product_3", F.lit(None).cast("bigint")).unionByName(frequent(three, "product_1", "product_2", "product_3"))
    return paths.select("product_1", "product_2", "product_3", "customers", (F.col("customers") / everyone).alias("share"))
