"""Sales reports built on the stored fact table.

``history`` is the output of ``shelf_weeks``. Purely additive reports take the
unaggregated ``dated_fact`` instead, which avoids that shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    greatest,
    grouping,
    hll_union_agg,
    lit,
    row_number,
    some,
    trunc,
    when,
)

from shelfweek.functions.measures import (
    cast_to_total_type,
    safe_divide,
    sum_measure,
    sum_measures,
    unit_price,
)
from shelfweek.functions.sketches import distinct_sketch, estimate_distinct_count
from shelfweek.operators.dimensions import get_product_attributes, get_store_attributes
from shelfweek.operators.joins import join_lookup
from shelfweek.operators.ordering import add_running_totals
from shelfweek.operators.shelves import (
    STORE_PRODUCT_KEY,
    trailing_four_week_window,
    value_at_day_offset,
    store_product_window,
)
from shelfweek.schemas import SALES_MEASURES

# Cumulative percentage of a country's sales covered by class A, and by classes A and B together.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_monthly_rollup(
    history: DataFrame, master: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up monthly sales and selling store counts by country, chain and brand."""
    brands = get_product_attributes(products).select("product_id", "brand")
    per_store = (
        join_lookup(history, brands, ["product_id"])
        .groupBy(trunc("week_end", "month").alias("month_start"), "store_id", "brand")
        .agg(
            *sum_measures(SALES_MEASURES), some(col("sold_units") > 0).alias("has_sold")
        )
    )
    levels = ["month_start", "country", "chain_id", "brand"]
    grain = (
        when(grouping("chain_id") == 1, "country")
        .when(grouping("brand") == 1, "chain")
        .otherwise("brand")
    )
    return (
        join_lookup(per_store, get_store_attributes(master), ["store_id"], "inner")
        .groupingSets([levels, levels[:3], levels[:2]], *levels)
        .agg(
            grain.alias("grain"),
            *sum_measures(SALES_MEASURES),
            count_distinct(when(col("has_sold"), col("store_id"))).alias(
                "selling_stores"
            ),
        )
        .select("grain", *levels, *SALES_MEASURES, "selling_stores")
    )


def compute_weekly_growth(history: DataFrame) -> DataFrame:
    """Compare each product's sales week over week, for all stores and for those reporting both weeks (same-store)."""
    product_window = Window.partitionBy("product_id")
    previous_units = col("units_before")
    same_store_units = col("same_units")
    same_store_previous_units = col("same_previous_units")
    return (
        history.withColumn(
            "units_before",
            value_at_day_offset("sold_units", store_product_window(), -7),
        )
        .groupBy("product_id", "week_end")
        .agg(
            sum_measure("sold_units").alias("sold_units"),
            count(previous_units).alias("same_stores"),
            sum_measure(when(previous_units.isNotNull(), col("sold_units"))).alias(
                "same_units"
            ),
            sum_measure(previous_units).alias("same_previous_units"),
        )
        .select(
            "product_id",
            "week_end",
            "sold_units",
            value_at_day_offset("sold_units", product_window, -7).alias(
                "previous_units"
            ),
            F.sum("sold_units")
            .over(trailing_four_week_window(product_window))
            .alias("trailing_units"),
            "same_stores",
            same_store_units,
            same_store_previous_units,
            safe_divide(
                same_store_units - same_store_previous_units, same_store_previous_units
            ).alias("same_growth"),
        )
    )


def rank_best_sellers(
    dated_fact: DataFrame, master: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products per chain and week, ranked by sales amount."""
    chains = get_store_attributes(master).select("store_id", "chain_id").dropna()
    chain_week_window = Window.partitionBy("chain_id", "week_end")
    amount = col("sold_amount")
    return (
        join_lookup(dated_fact, chains, ["store_id"], "inner")
        .groupBy("chain_id", "week_end", "product_id")
        .agg(*sum_measures(SALES_MEASURES))
        .filter(amount > 0)
        .select(
            "chain_id",
            "week_end",
            row_number()
            .over(chain_week_window.orderBy(amount.desc(), "product_id"))
            .alias("sales_rank"),
            "product_id",
            *SALES_MEASURES,
            safe_divide(amount, F.sum(amount).over(chain_week_window)).alias(
                "amount_share"
            ),
        )
        .filter(col("sales_rank") <= top_n)
    )


def assign_abc_classes(dated_fact: DataFrame, master: DataFrame) -> DataFrame:
    """Rank each country's store-product pairs by sales amount and assign ABC classes.

    A pair's class depends on the cumulative sales share of the pairs ranked above it.
    """
    amount = col("sold_amount")
    totals = (
        dated_fact.groupBy(*STORE_PRODUCT_KEY)
        .agg(sum_measure(amount).alias("sold_amount"))
        .filter(amount > 0)
    )
    countries = get_store_attributes(master).select("store_id", "country")
    ranked = add_running_totals(
        join_lookup(totals, countries, ["store_id"], "inner"),
        {"sales_rank": lit(1), "running_amount": amount},
        order_by=[amount.desc(), "store_id", "product_id"],
        within=["country"],
    )
    preceding_amount = col("running_amount") - amount
    country_total = col("running_amount_overall")
    abc_class = (
        when(preceding_amount * 100 < country_total * CLASS_A_PERCENT, "A")
        .when(preceding_amount * 100 < country_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "store_id",
        "product_id",
        "country",
        amount,
        "sales_rank",
        "running_amount",
        abc_class.alias("abc_class"),
    )


def compute_distribution(history: DataFrame, master: DataFrame) -> DataFrame:
    """Compute numeric and sales-weighted distribution: the share of a country's active stores carrying each product.

    Each active store is counted once, on the row with its minimum product ID, so country and
    product totals come from the same aggregation and the history is scanned only once.
    """
    store_week_window = Window.partitionBy("store_id", "week_end")
    country_week_window = Window.partitionBy("country", "week_end")
    weighted = history.withColumns(
        {
            "weight": greatest(F.sum("sold_amount").over(store_week_window), lit(0)),
            "stands_for_store": col("product_id")
            == F.min("product_id").over(store_week_window),
        }
    )
    is_carried = (col("sold_units") > 0) | (col("store_units") > 0)
    active_stores = F.sum("stores").over(country_week_window)
    return (
        join_lookup(
            weighted,
            get_store_attributes(master).select("store_id", "country"),
            ["store_id"],
            "inner",
        )
        .groupBy("country", "week_end", "product_id")
        .agg(
            count_if(is_carried).alias("carrying_stores"),
            sum_measure(when(is_carried, col("weight"))).alias("carrying_weight"),
            count_if("stands_for_store").alias("stores"),
            sum_measure(when(col("stands_for_store"), col("weight"))).alias(
                "stores_weight"
            ),
        )
        .select(
            "country",
            "week_end",
            "product_id",
            active_stores.alias("active_stores"),
            "carrying_stores",
            (col("carrying_stores") / active_stores).alias("numeric_share"),
            safe_divide(
                col("carrying_weight"), F.sum("stores_weight").over(country_week_window)
            ).alias("weighted_share"),
        )
    )


def compute_promotion_uplift(
    history: DataFrame, min_discount_percent: int
) -> DataFrame:
    """Compare each product's sales in discounted weeks with its regular-price sales in the same stores.

    A store-product pair's regular price is the lower median of its weekly prices, so it always has baseline weeks.
    """
    units = col("sold_units")
    price = col("price")
    regular_price = col("regular_price")
    price_window = store_product_window().orderBy(price)
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_upper_half = row_number().over(price_window) * 2 >= count("*").over(full_window)
    meets_min_discount = price * 100 <= regular_price * (100 - min_discount_percent)
    is_promoted = meets_min_discount & (price < regular_price)
    return (
        history.filter((units > 0) & (col("sold_amount") > 0))
        .withColumn("price", unit_price(col("sold_amount"), units))
        .withColumn("is_upper_half", is_upper_half)
        .withColumn(
            "regular_price", F.min(when(col("is_upper_half"), price)).over(full_window)
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            count_if(is_promoted).alias("weeks"),
            F.sum(when(is_promoted, units)).alias("units"),
            F.sum(when(is_promoted, 1 - safe_divide(price, regular_price))).alias(
                "discounts"
            ),
            avg(when(~is_promoted, units.cast("double"))).alias("regular_rate"),
        )
        .filter(col("weeks") > 0)
        .groupBy("product_id")
        .agg(
            count("*").alias("stores"),
            F.sum("weeks").alias("promoted_weeks"),
            (F.sum("discounts") / F.sum("weeks")).alias("mean_discount"),
            sum_measure("units").alias("promoted_units"),
            F.sum(col("regular_rate") * col("weeks")).alias("regular_units"),
        )
        .withColumn(
            "uplift", safe_divide(col("promoted_units"), col("regular_units")) - 1
        )
    )


def build_weekly_store_sketches(history: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog sketch of the selling stores for each product and week."""
    grouped = history.filter(col("sold_units") > 0).groupBy("product_id", "week_end")
    return grouped.agg(
        sum_measure("sold_units").alias("sold_units"),
        distinct_sketch("store_id").alias("sketch"),
    )


def selling_stores(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate each product's distinct selling stores per month and over ``All`` weeks."""
    periods = array(date_format("week_end", "yyyy-MM"), lit("All"))
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("product_id", "period_label")
        .agg(
            cast_to_total_type(F.sum("sold_units")).alias("sold_units"),
            estimate_distinct_count(hll_union_agg("sketch")).alias("stores"),
        )
    )
