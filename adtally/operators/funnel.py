"""Request-funnel operators: one row per offered deal with its resolved floor price.

Each funnel row is one ad request with an array of offered deal tokens
(``id``, ``id__floor``, ``id__0`` ...). The explosion copies the request's
measures to every deal it offered, so sums per deal are valid but sums across
deals double count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import (
    country_bucket,
    day_key_to_date,
    lenient_double,
    programmatic_flag,
    ratio,
    utc_date,
    utc_day_start,
)
from adtally.sources.tables import scan_dates

# Placeholder token that marks a request without real deals.
PLACEHOLDER_DEAL = "N/A"
UNRESOLVED_FLOOR = -1.0

# Measures copied unchanged to every exploded deal row, in output order.
MEASURES = (
    "delivery_requests", "delivery_impressions", "delivery_clicks", "delivery_passbacks",
    "publisher_requests", "creative_responses", "creative_wins", "creative_cost",
    "ias_inview1s_impressions", "ias_inview5s_impressions", "ias_inview15s_impressions",
    "ias_fullyinview0s_impressions", "ias_fullyinview1s_impressions",
    "ias_fullyinview5s_impressions", "ias_fullyinview15s_impressions",
    "ias_video_vtc_impressions", "ias_inview10s_impressions", "ias_inview30s_impressions",
    "ias_measured_impression", "hb_win_cost",
)
# The one measure whose NULL is reported as 0.
ZERO_FILLED = "ias_inview1s_impressions"


def drop_reason(deals: Column | str = "request_deals") -> Column:
    """Why the explosion drops a row, or NULL when it keeps it.

    ``null_deals``: the array is NULL; ``no_deals``: it is empty; ``null_deal``:
    it holds a NULL element; ``na_deal``: an element is exactly the placeholder.
    """
    d = F.col(deals) if isinstance(deals, str) else deals
    return (F.when(d.isNull(), F.lit("null_deals"))
            .when(F.size(d) == 0, F.lit("no_deals"))
            .when(F.exists(d, lambda x: x.isNull()), F.lit("null_deal"))
            .when(F.exists(d, lambda x: x == PLACEHOLDER_DEAL), F.lit("na_deal")))


def drop_placeholder_deals(funnel: DataFrame) -> DataFrame:
    """Drops whole rows whose deal array is NULL or empty, or holds NULL or the placeholder."""
    return funnel.where(drop_reason().isNull())


def resolve_floor(token: Column, request_floor: Column) -> Column:
    """The token's second ``__`` part as a floor; 0 defers to the request's floor.

    A missing or non-numeric part, or a deferred NULL floor, gives -1.0.
    """
    p = lenient_double(F.try_element_at(F.split(token, "__"), F.lit(2)))
    return F.coalesce(F.when(p == 0, request_floor).otherwise(p), F.lit(UNRESOLVED_FLOOR))


def explode_funnel_deals(funnel: DataFrame) -> DataFrame:
    """One row per offered deal (duplicates kept), in the published 33-column order.

    Request dates are truncated to the UTC day, the country is bucketed, the
    deal type becomes a programmatic flag, three ids are renamed and the floor
    is resolved per token.
    """
    kept = drop_placeholder_deals(funnel)
    exploded = kept.select("*", F.explode("request_deals").alias("_token"))
    measures = [F.coalesce(F.col(m), F.lit(0)).alias(m) if m == ZERO_FILLED else F.col(m)
                for m in MEASURES]
    return exploded.select(
        "dt",
        utc_day_start("request_po_date").alias("request_po_date"),
        utc_day_start("request_utc_date").alias("request_utc_date"),
        country_bucket("geo_country").alias("geo_country"),
        "publisher_id",
        F.split(F.col("_token"), "__")[0].alias("deal_id"),
        "selected_deal",
        "device_type",
        programmatic_flag("response_programmatic_deal_type").alias("is_programmatic"),
        F.col("media_supply_source_id").alias("supply_source_id"),
        F.col("publisher_ut_placement_group_id").alias("ut_placement_group_id"),
        F.col("response_selected_ad_unit_id").alias("ad_unit_id"),
        *measures,
        resolve_floor(F.col("_token"), F.col("request_deal_floor_price"))
        .alias("request_deal_floor_price"),
    )


def dropped_funnel_requests(funnel: DataFrame) -> DataFrame:
    """Rows the explosion drops, per load day and reason."""
    return (funnel.select("dt", drop_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("dt", "reason").agg(F.count(F.lit(1)).alias("rows")))


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def deal_daily_delivery(exploded: DataFrame) -> DataFrame:
    """Offers, impressions, clicks and cost per day and deal (valid per deal only)."""
    return (exploded.groupBy("dt", "deal_id")
            .agg(F.count(F.lit(1)).alias("offers"),
                 _sum0("delivery_impressions").alias("impressions"),
                 _sum0("delivery_clicks").alias("clicks"),
                 F.coalesce(F.sum("creative_cost"), F.lit(0.0)).alias("cost")))


def deal_floor_summary(exploded: DataFrame) -> DataFrame:
    """Per deal: offers, unresolved floors and the range of resolved floors."""
    floor = F.col("request_deal_floor_price")
    resolved = F.when(floor != UNRESOLVED_FLOOR, floor)
    return (exploded.groupBy("deal_id")
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_if(floor == UNRESOLVED_FLOOR).alias("unresolved"),
                 F.min(resolved).alias("min_floor"),
                 F.max(resolved).alias("max_floor")))


def deal_selection_rate_daily(exploded: DataFrame) -> DataFrame:
    """Per day and deal: offers, offers where the deal was the selected one, and the rate."""
    chosen = F.coalesce(F.col("selected_deal") == F.col("deal_id"), F.lit(False))
    return (exploded.groupBy("dt", "deal_id")
            .agg(F.count(F.lit(1)).alias("offers"), F.count_if(chosen).alias("selected"))
            .withColumn("selection_rate", ratio("selected", "offers")))


def viewability_by_deal_daily(exploded: DataFrame) -> DataFrame:
    """In-view and measured impressions and the viewable rate per day and deal."""
    return (exploded.groupBy("dt", "deal_id")
            .agg(_sum0("ias_inview1s_impressions").alias("inview"),
                 _sum0("ias_measured_impression").alias("measured"))
            .withColumn("viewable_rate", ratio("inview", "measured")))


def programmatic_share_daily(funnel: DataFrame) -> DataFrame:
    """Requests and impressions per day, country bucket and programmatic flag."""
    return (funnel.select("dt", country_bucket("geo_country").alias("country"),
                          programmatic_flag("response_programmatic_deal_type")
                          .alias("is_programmatic"),
                          "delivery_impressions")
            .groupBy("dt", "country", "is_programmatic")
            .agg(F.count(F.lit(1)).alias("requests"),
                 _sum0("delivery_impressions").alias("impressions")))


def funnel_late_loads(funnel: DataFrame) -> DataFrame:
    """Per load day: rows, rows of earlier request days and the largest delay in days."""
    lag = F.datediff(day_key_to_date("dt"), utc_date("request_utc_date"))
    return (funnel.select("dt", lag.alias("lag"))
            .groupBy("dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > 0).alias("late_rows"),
                 F.coalesce(F.max(F.when(F.col("lag") > 0, F.col("lag"))), F.lit(0))
                 .cast("int").alias("max_lag_days")))


def explode_days(spark: SparkSession, table: str, dates: Sequence[str]) -> DataFrame:
    """Exploded deals of the listed day partitions of a catalog funnel table."""
    return explode_funnel_deals(scan_dates(spark, table, dates))
