"""Sales marts: lifetime and monthly aggregates per customer, salesperson,
store and product.

Rules shared by every mart:

* a purchase or transaction is one input row; repeated rows count each time;
* sums are exact decimal sums of ``total_cost`` that skip nulls (null when all
  are null); averages divide that sum by the number of non-null costs and
  round half up to cents;
* null keys and null months form their own groups; months without sales have
  no row.

Marts over *all* sales read ``sale_facts`` directly.  Marts over *enriched*
sales use ``enrich.weighted_sales``: each surviving sale carries the number of
enriched rows it stands for, so the product fan-out is applied as a weight
instead of duplicating rows before the shuffle.  Every aggregate is a plain
``groupBy``, which Spark splits into a map-side partial aggregate and a final
aggregate, so hot keys are combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import month_key
from salesmart.functions.money import (
    DEFAULT_COMMISSION_RATE,
    commission,
    half_up_ratio,
    money,
    sum_money,
)
from salesmart.operators import enrich
from salesmart.operators.joins import dimension_join
from salesmart.sources.tables import Dimensions


def _spend(weight: str | None = None) -> list[Column]:
    """Partial measures: ``_sum`` of cost, ``_rows`` and ``_costed`` rows."""
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    costed = (
        F.count("total_cost")
        if weight is None
        else F.sum(F.when(F.col("total_cost").isNotNull(), F.col(weight)))
    )
    return [
        sum_money(F.col("total_cost"), None if weight is None else F.col(weight)).alias("_sum"),
        rows.cast("bigint").alias("_rows"),
        F.coalesce(costed, F.lit(0)).cast("bigint").alias("_costed"),
    ]


def _with_month(df: DataFrame, name: str) -> DataFrame:
    """Add the sale's month as its first day (a date).

    Grouping on a date is cheaper than on text; ``_label_months`` turns it
    into ``yyyy-MM`` once per group after the aggregation.
    """
    return df.withColumn(name, F.trunc(F.col("sales_date"), "month"))


def _label_months(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, month_key(F.col(name)))


def _spend_columns(keys: list[str], names: tuple[str, str, str]) -> list:
    total, count, average = names
    return [
        *keys,
        money(F.col("_sum")).alias(total),
        F.col("_rows").alias(count),
        half_up_ratio(F.col("_sum"), F.col("_costed")).alias(average),
    ]


def _spend_mart(df: DataFrame, keys: list[str], names: tuple[str, str, str], weight=None):
    agg = df.groupBy(*keys).agg(*_spend(weight))
    return agg.select(*_spend_columns(keys, names))


# --- marts over all stored sales -------------------------------------------


def customer_purchases(sales: DataFrame) -> DataFrame:
    """Lifetime spend per customer: total, average and purchase count."""
    m = _spend_mart(sales, ["customer_id"], ("total_purchases", "purchase_count", "avg_purchase"))
    return m.select("customer_id", "total_purchases", "avg_purchase", "purchase_count")


def sales_commission(sales: DataFrame, rate: Decimal | str = DEFAULT_COMMISSION_RATE) -> DataFrame:
    """Lifetime sales per salesperson with a flat commission."""
    agg = sales.groupBy("sales_person_id").agg(sum_money(F.col("total_cost")).alias("_sum"))
    return agg.select(
        "sales_person_id",
        money(F.col("_sum")).alias("total_sales"),
        commission(F.col("_sum"), rate).alias("commission"),
    )


def customer_monthly_purchases(sales: DataFrame) -> DataFrame:
    """Spend per customer and calendar month."""
    df = _with_month(sales, "purchase_month")
    out = _spend_mart(
        df,
        ["customer_id", "purchase_month"],
        ("total_purchases", "purchase_count", "avg_purchase_amount"),
    )
    return _label_months(out, "purchase_month")


def salesperson_monthly_sales(sales: DataFrame) -> DataFrame:
    """Sales per salesperson and calendar month."""
    df = _with_month(sales, "sales_month")
    out = _spend_mart(
        df,
        ["sales_person_id", "sales_month"],
        ("total_sales", "transaction_count", "avg_transaction_value"),
    )
    return _label_months(out, "sales_month")


def salesperson_monthly_commission(
    sales: DataFrame, rate: Decimal | str = DEFAULT_COMMISSION_RATE
) -> DataFrame:
    """Monthly sales and commission per salesperson, for monthly payouts."""
    df = _with_month(sales, "sales_month")
    agg = df.groupBy("sales_person_id", "sales_month").agg(
        sum_money(F.col("total_cost")).alias("_sum")
    )
    out = agg.select(
        "sales_person_id",
        "sales_month",
        money(F.col("_sum")).alias("total_sales"),
        commission(F.col("_sum"), rate).alias("commission"),
    )
    return _label_months(out, "sales_month")


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime spend; ties by smaller id.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    at most k rows per partition, so no task sees more than its own share.
    """
    spend = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            sum_money(F.col("total_cost")).alias("_sum"),
            F.count(F.lit(1)).alias("purchase_count"),
        )
        .where(F.col("_sum").isNotNull())
    )
    top = spend.orderBy(F.col("_sum").desc(), F.col("customer_id").asc()).limit(k)
    order = Window.orderBy(F.col("_sum").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        money(F.col("_sum")).alias("total_purchases"),
        F.col("purchase_count").cast("bigint").alias("purchase_count"),
    )


def mart_preview(mart: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first n rows of a mart in ascending key order, nulls first."""
    return mart.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


# --- marts over enriched sales ---------------------------------------------


def _customer_named(agg: DataFrame, dims: Dimensions) -> DataFrame:
    """Join a customer-keyed aggregate to the customers, adding the name."""
    names = enrich.customer_dim(dims.customers).select("customer_id", "customer_name")
    return dimension_join(agg, names, "customer_id", bound=dims.customers)


def customer_monthly_mart(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Spend per customer and month over enriched sales, with the customer's name.

    Sales are aggregated to customer-months first; only that aggregate is
    joined to the customers.
    """
    df = _with_month(enrich.weighted_sales(sales, dims, require_customer=False), "purchase_month")
    agg = _spend_mart(
        df.where(F.col("customer_id").isNotNull()),
        ["customer_id", "purchase_month"],
        ("total_purchases", "purchase_count", "avg_purchase_amount"),
        weight="matches",
    )
    out = _customer_named(agg, dims).select(
        "customer_id",
        "purchase_month",
        "customer_name",
        "total_purchases",
        "purchase_count",
        "avg_purchase_amount",
    )
    return _label_months(out, "purchase_month")


def customer_lifetime_mart(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Lifetime spend per customer over enriched sales, with the customer's name."""
    df = enrich.weighted_sales(sales, dims, require_customer=False)
    agg = _spend_mart(
        df.where(F.col("customer_id").isNotNull()),
        ["customer_id"],
        ("total_purchases", "purchase_count", "avg_purchase_amount"),
        weight="matches",
    )
    return _customer_named(agg, dims).select(
        "customer_id", "customer_name", "total_purchases", "purchase_count", "avg_purchase_amount"
    )


def store_monthly_sales(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Sales per store and month over enriched sales."""
    df = _with_month(enrich.weighted_sales(sales, dims), "sales_month")
    out = _spend_mart(
        df,
        ["store_id", "sales_month"],
        ("total_sales", "transaction_count", "avg_transaction_value"),
        weight="matches",
    )
    return _label_months(out, "sales_month")


def store_performance(sales: DataFrame, dims: Dimensions, approximate: bool = False,
                      rsd: float = 0.025) -> DataFrame:
    """Store-month sales, transactions, average value and distinct customers.

    With ``approximate`` the distinct count is a HyperLogLog++ estimate with
    relative standard deviation ``rsd``: fixed memory per group (2 KB of
    registers at the default), however many customers it has, for very long
    histories.  The default keeps estimates well inside a 10% error.
    """
    return store_measures(enrich.weighted_sales(sales, dims), approximate, rsd)


def store_measures(weighted: DataFrame, approximate: bool = False, rsd: float = 0.025) -> DataFrame:
    """``store_performance`` of sales that carry their weight in ``matches``."""
    df = _with_month(weighted, "sales_month")
    if approximate:
        # Otherwise every task would hold registers for nearly all stores and months.
        df = df.repartition("store_id", "sales_month")
    distinct = (
        F.approx_count_distinct("customer_id", rsd).alias("_customers")
        if approximate
        else F.count_distinct("customer_id").alias("_customers")
    )
    agg = df.groupBy("store_id", "sales_month").agg(*_spend("matches"), distinct)
    cols = [
        "store_id",
        "sales_month",
        money(F.col("_sum")).alias("total_sales"),
        F.col("_rows").alias("transaction_count"),
    ]
    if approximate:
        out = agg.select(*cols, F.col("_customers").cast("bigint").alias("unique_customers_approx"))
    else:
        out = agg.select(
            *cols,
            half_up_ratio(F.col("_sum"), F.col("_costed")).alias("avg_transaction_value"),
            F.col("_customers").cast("bigint").alias("unique_customers"),
        )
    return _label_months(out, "sales_month")


def product_performance(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Product-month revenue, units, transactions and average sale price."""
    return product_measures(enrich.weighted_sales(sales, dims))


def product_measures(weighted: DataFrame) -> DataFrame:
    """``product_performance`` of sales that carry their weight in ``matches``."""
    df = _with_month(weighted, "sales_month")
    w = F.col("matches")
    agg = df.groupBy("product_name", "sales_month").agg(
        sum_money(F.col("total_cost"), w).alias("_sum"),
        F.sum(F.col("quantity").cast("bigint") * w).alias("_qty"),
        F.sum(w).alias("_rows"),
        sum_money(F.col("price"), w).alias("_price_sum"),
        F.sum(F.when(F.col("price").isNotNull(), w)).alias("_priced"),
    )
    out = agg.select(
        "product_name",
        "sales_month",
        money(F.col("_sum")).alias("total_sales"),
        F.col("_qty").cast("bigint").alias("total_quantity"),
        F.col("_rows").cast("bigint").alias("transaction_count"),
        half_up_ratio(F.col("_price_sum"), F.col("_priced")).alias("avg_price"),
    )
    return _label_months(out, "sales_month")


def sales_detail_mart(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """One row per enriched sale: store, month, salesperson, cost and manager."""
    rows = enrich.enrich_sales(sales, dims)
    return rows.select(
        "store_id",
        month_key(F.col("sales_date")).alias("sales_month"),
        "sales_person_id",
        "total_cost",
        "store_manager_name",
    )


def store_customer_retention(sales: DataFrame) -> DataFrame:
    """Per store and month: distinct customers, how many of them buy at the
    same store again the next calendar month, and that share.

    Sales without a store, customer or date are left out.  Visits are reduced
    to distinct (store, month, customer) first, so a customer with many sales
    is one row per store and month; each visit then looks up the same store
    and customer one month later with an equi-join.
    """
    month = F.trunc(F.col("sales_date"), "month")
    visits = (
        sales.where(
            F.col("store_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & F.col("sales_date").isNotNull()
        )
        .select("store_id", month.alias("sales_month"), "customer_id")
        .distinct()
    )
    later = visits.select(
        "store_id",
        "customer_id",
        F.add_months(F.col("sales_month"), -1).alias("sales_month"),
        F.lit(True).alias("_returns"),
    )
    counted = (
        visits.join(later, ["store_id", "sales_month", "customer_id"], "left")
        .groupBy("store_id", "sales_month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("_returns").alias("returning_customers"),
        )
    )
    out = counted.select(
        "store_id",
        "sales_month",
        F.col("customers").cast("bigint"),
        F.col("returning_customers").cast("bigint"),
        (F.col("returning_customers") / F.col("customers")).alias("returning_share"),
    )
    return _label_months(out, "sales_month")


# Two to this power cells give estimates of distinct customers a standard error of 0.8 %.
SKETCH_CELLS_LOG2 = 14
PERIODS = {
    "month": "date_format(first_day, 'yyyy-MM')",
    "quarter": "concat(year(first_day), '-Q', quarter(first_day))",
    "year": "cast(year(first_day) AS string)",
}


def store_month_customers(sales: DataFrame) -> DataFrame:
    """Per store and month: the sales, and a sketch of the customers that can be merged.

    ``first_day`` is the month's first day; sales without a date are left out.
    """
    dated = sales.where(F.col("sales_date").isNotNull())
    return dated.groupBy("store_id", F.trunc("sales_date", "month").alias("first_day")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_agg("customer_id", SKETCH_CELLS_LOG2).alias("customers"),
    )


def customers_by_period(summaries: DataFrame) -> DataFrame:
    """Sales and estimated distinct customers per store and month, quarter and year,
    from the summaries of ``store_month_customers`` alone."""
    periods = F.array(
        *[F.struct(F.lit(p).alias("period_type"), F.expr(e).alias("period")) for p, e in PERIODS.items()]
    )
    return (
        summaries.select("store_id", "transaction_count", "customers", F.inline(periods))
        .groupBy("store_id", "period_type", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers_approx"),
        )
    )


# --- two marts from one pass ----------------------------------------------
#
# A job that publishes a customer mart and a salesperson mart from the same
# sales can aggregate both in one pass with grouping sets: each sale is
# expanded once per set in memory and combined map-side, instead of the sales
# being scanned twice.  ``grouping_id`` tells the sets apart (null keys stay
# their own groups); callers materialise the small result once and split it.

_CUSTOMER_SET = 2
_PERSON_SET = 4


def spend_by_customer_and_person(
    sales: DataFrame, monthly: bool, extra: Sequence[Column] = ()
) -> DataFrame:
    """Spend measures per customer and per salesperson (per month when
    ``monthly``) in one aggregation; split with the ``*_from_sets`` helpers.
    ``extra`` aggregates are added to each group."""
    df = _with_month(sales, "_month") if monthly else sales.withColumn("_month", F.lit(None))
    return df.groupingSets(
        [["customer_id", "_month"], ["sales_person_id", "_month"]],
        "customer_id",
        "sales_person_id",
        "_month",
    ).agg(*_spend(), F.grouping_id().alias("_set"), *extra)


def merge_spend(parts: DataFrame) -> DataFrame:
    """Spend measures of separate batches of sales, each from
    ``spend_by_customer_and_person``, as if all had been aggregated at once."""
    return parts.groupBy("_set", "customer_id", "sales_person_id", "_month").agg(
        sum_money(F.col("_sum")).alias("_sum"),
        F.sum("_rows").alias("_rows"),
        F.sum("_costed").alias("_costed"),
    )


def customer_monthly_from_sets(sets: DataFrame) -> DataFrame:
    rows = sets.where(F.col("_set") == _CUSTOMER_SET).withColumnRenamed("_month", "purchase_month")
    out = rows.select(
        *_spend_columns(
            ["customer_id", "purchase_month"],
            ("total_purchases", "purchase_count", "avg_purchase_amount"),
        )
    )
    return _label_months(out, "purchase_month")


def salesperson_monthly_from_sets(sets: DataFrame) -> DataFrame:
    rows = sets.where(F.col("_set") == _PERSON_SET).withColumnRenamed("_month", "sales_month")
    out = rows.select(
        *_spend_columns(
            ["sales_person_id", "sales_month"],
            ("total_sales", "transaction_count", "avg_transaction_value"),
        )
    )
    return _label_months(out, "sales_month")


def customer_lifetime_from_sets(sets: DataFrame) -> DataFrame:
    rows = sets.where(F.col("_set") == _CUSTOMER_SET)
    out = rows.select(
        *_spend_columns(["customer_id"], ("total_purchases", "purchase_count", "avg_purchase"))
    )
    return out.select("customer_id", "total_purchases", "avg_purchase", "purchase_count")


def commission_from_sets(
    sets: DataFrame, rate: Decimal | str = DEFAULT_COMMISSION_RATE
) -> DataFrame:
    rows = sets.where(F.col("_set") == _PERSON_SET)
    return rows.select(
        "sales_person_id",
        money(F.col("_sum")).alias("total_sales"),
        commission(F.col("_sum"), rate).alias("commission"),
    )


# --- run log and reconciliation --------------------------------------------


def stage_row_counts(sales: DataFrame) -> DataFrame:
    """Rows entering the monthly marts and rows of each mart, as three rows.

    One aggregation: distinct (key, month) pairs are counted as structs, so a
    null key or month counts as one value.
    """
    month = month_key(F.col("sales_date"))
    counts = sales.select(
        F.struct(F.col("customer_id"), month).alias("_c"),
        F.struct(F.col("sales_person_id"), month).alias("_s"),
    ).agg(
        F.count(F.lit(1)).alias("input"),
        F.count_distinct("_c").alias("customer_monthly"),
        F.count_distinct("_s").alias("salesperson_monthly"),
    )
    return counts.select(
        F.expr(
            "stack(3, 'input', input, 'customer_monthly', customer_monthly, "
            "'salesperson_monthly', salesperson_monthly) as (stage, row_count)"
        )
    ).select("stage", F.col("row_count").cast("bigint"))


def mart_row_counts(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of each published mart and whether every mart has rows."""
    parts = [m.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("mart_name"), "row_count") for name, m in marts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    everything = Window.partitionBy(F.lit(1))
    return out.select(
        "mart_name",
        F.col("row_count").cast("bigint"),
        (F.min("row_count").over(everything) > 0).alias("passed"),
    )


def reconcile_customer_marts(lifetime: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compare each customer's lifetime totals with the sum of their months.

    ``lifetime`` has customer_id, total_purchases, purchase_count; ``monthly``
    has those per month.  Customers are matched null-safely.
    """
    months = monthly.groupBy("customer_id").agg(
        F.sum("total_purchases").alias("monthly_sum"),
        F.sum("purchase_count").alias("monthly_count"),
    )
    life = lifetime.select(
        F.col("customer_id").alias("_cid"),
        F.col("total_purchases").alias("lifetime_total"),
        F.col("purchase_count").alias("lifetime_count"),
    )
    joined = life.join(months, life["_cid"].eqNullSafe(months["customer_id"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("_cid"), F.col("customer_id")).alias("customer_id"),
        money(F.col("lifetime_total")).alias("lifetime_total"),
        money(F.col("monthly_sum")).alias("monthly_sum"),
        F.coalesce(F.col("lifetime_count"), F.lit(0)).cast("bigint").alias("lifetime_count"),
        F.coalesce(F.col("monthly_count"), F.lit(0)).cast("bigint").alias("monthly_count"),
        (
            F.col("lifetime_total").eqNullSafe(F.col("monthly_sum"))
            & (
                F.coalesce(F.col("lifetime_count"), F.lit(0))
                == F.coalesce(F.col("monthly_count"), F.lit(0))
            )
        ).alias("balanced"),
    )
