"""Alerts for store names and barcodes that appear in sales but do not resolve to an ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfweek.functions.keys import is_product_barcode
from shelfweek.operators import conform, dimensions
from shelfweek.operators.joins import join_lookup, materialize_if_large
from shelfweek.schemas import LONG, TEXT, struct
from shelfweek.streaming.maintainer import Journal, Maintainer

_ALERT_KEY = ("alert_kind", "country", "feed_value")
_ALERTS_SCHEMA = struct(**dict.fromkeys(_ALERT_KEY, TEXT), known_ids=LONG)


class AlertMaintainer(Maintainer):
    """Appends an alert the first time a value in the raw sales stream does not resolve to exactly one ID.

    Alerts are deduplicated against the stored table. Streaming deduplication has no partial aggregation
    before the shuffle, so it would cause skew by sending every row of a popular barcode to one task.
    """

    def __init__(
        self, spark: SparkSession, folder: str, listing: DataFrame, products: DataFrame
    ):
        super().__init__(spark, folder)
        self.alerts = Journal(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        keys_df = dimensions.classify_key_status(
            dimensions.get_listing_keys(listing).union(
                dimensions.get_product_keys(products)
            )
        )
        lookup_df = keys_df.select(
            when(col("dimension_name") == "listing", "store")
            .otherwise("barcode")
            .alias("alert_kind"),
            "country",
            col("lookup_key").alias("feed_value"),
            col("distinct_ids").alias("known_ids"),
        )
        self._known = materialize_if_large(lookup_df)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        barcode = col("barcode")
        values = [
            col("store_name").alias("store"),
            when(is_product_barcode(barcode), barcode).alias("barcode"),
        ]
        sales_df = conform.parse_valid_rows(stream_df, conform.SALES)
        return sales_df.unpivot("country", values, "alert_kind", "feed_value").dropna(
            subset="feed_value"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        id_counts_df = join_lookup(batch_df.distinct(), self._known, _ALERT_KEY).fillna(
            {"known_ids": 0}
        )
        existing_df = self.alerts.read().filter(col("batch_id") < batch_id)
        new_alerts_df = join_lookup(
            id_counts_df.filter(col("known_ids") != 1),
            existing_df,
            _ALERT_KEY,
            "left_anti",
        )
        self.alerts.add(new_alerts_df, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")
