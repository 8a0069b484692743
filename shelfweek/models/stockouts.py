"""Stockout risk: the probability that an in-stock store-product is out of stock one week later."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    least,
    lit,
    log1p,
)

from shelfweek.functions.measures import safe_divide
from shelfweek.models.demand import non_negative
from shelfweek.models.linear import LinearModel, fit_logistic
from shelfweek.operators.shelves import (
    STORE_PRODUCT_KEY,
    date_range_window,
    trailing_four_week_window,
    value_at_day_offset,
    store_product_window,
)

FEATURES = (
    "log_stock",
    "log_supply",
    "log_usual_stock",
    "log_recent_rate",
    "log_usual_rate",
    "stock_cover",
    "supply_cover",
    "has_transit",
    "has_dc_stock",
    "empty_share",
)

# Cap on weeks of cover: additional cover does not reduce the one-week stockout risk.
SAFE_COVER_WEEKS = 3.0
RISK_BINS = 10_000


def build_risk_examples(history: DataFrame) -> DataFrame:
    """Return ``FEATURES`` and the ``went_empty`` label for each in-stock store-product week.

    Features use no future data. The label is null if the following week was not reported.
    """
    window = store_product_window()
    expanding_window = date_range_window(window, Window.unboundedPreceding, 0)
    stock = col("stock")
    sales = col("sales")
    transit = col("transit")
    avg_sales = avg(sales).over(expanding_window)
    features = {
        "log_stock": log1p(stock),
        "log_supply": log1p(stock + transit),
        "log_usual_stock": log1p(avg(stock).over(expanding_window)),
        "log_recent_rate": log1p(avg(sales).over(trailing_four_week_window(window))),
        "log_usual_rate": log1p(avg_sales),
        # Additive smoothing avoids extreme values for store-products with little history or no sales.
        "stock_cover": least(stock / (avg_sales + 0.5), lit(SAFE_COVER_WEEKS)),
        "supply_cover": least(
            (stock + transit) / (avg_sales + 0.5), lit(SAFE_COVER_WEEKS)
        ),
        "has_transit": transit > 0,
        "has_dc_stock": col("dc_units") > 0,
        "empty_share": (count_if(stock == 0).over(expanding_window) + 0.5)
        / (count("*").over(expanding_window) + 5),
    }
    measures = {
        "stock": "store_units",
        "sales": "sold_units",
        "transit": "transit_units",
    }
    return (
        history.withColumns(
            {name: non_negative(measure) for name, measure in measures.items()}
        )
        .select(
            *STORE_PRODUCT_KEY,
            "week_end",
            "store_units",
            (value_at_day_offset(stock, window, 7) == 0).alias("went_empty"),
            *[features[name].cast("double").alias(name) for name in FEATURES],
        )
        .filter(col("store_units") > 0)
    )


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression for stockout risk on the labeled examples."""
    return fit_logistic(examples.dropna(subset="went_empty"), FEATURES, "went_empty")


def score_risk(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Replace the feature columns with the predicted probability of ``went_empty``."""
    return examples.withColumn("risk", 1 / (1 + exp(-model.score()))).drop(*FEATURES)


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return a single row with the area under the ROC curve, computed from a histogram of risk scores."""
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scored.groupBy(floor(col("risk") * RISK_BINS).alias("bin"))
        .agg(
            count_if("went_empty").alias("positives"),
            count_if(~col("went_empty")).alias("negatives"),
        )
        .withColumn("pairs_in_order", positives * negatives_below)
        .agg(
            F.sum(positives).alias("went_empty"),
            F.sum(negatives).alias("stayed_stocked"),
            safe_divide(F.sum("pairs_in_order"), total_pairs).alias("area_under_roc"),
        )
    )
