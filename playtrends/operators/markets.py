"""Roll up plays to local, global and ex-US markets in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from playtrends.functions import places

COUNTRY_COLUMNS = ("country_code", "country_name")
LOCATION_COLUMNS = (*COUNTRY_COLUMNS, "region_dma_code", "dma_name")


def roll_up_markets(counts: DataFrame) -> DataFrame:
    """Explode each count into rows for its local, global and (if applicable) ex-US markets.

    The local row uses ``streams``. The global rows use ``global_streams``, which is smaller when a
    lookup maps one play to several locations. The caller must aggregate the result.
    """

    def build_global_row(code: str, name: str, streams: Column) -> Column:
        location = (
            lit(value).alias(column)
            for value, column in zip((code, name, "", ""), LOCATION_COLUMNS)
        )
        return struct(*location, streams.alias("streams"))

    global_streams = col("global_streams")
    ex_us_streams = when(col("country_code") != places.HOME_COUNTRY, global_streams)
    levels = array(
        struct(*LOCATION_COLUMNS, "streams"),
        build_global_row(places.GLOBAL_CODE, places.GLOBAL_NAME, global_streams),
        build_global_row(places.ABROAD_CODE, places.ABROAD_NAME, ex_us_streams),
    )
    other_cols = [
        name
        for name in counts.columns
        if name not in (*LOCATION_COLUMNS, "streams", "global_streams")
    ]
    return counts.select(*other_cols, inline(levels)).filter(col("streams") > 0)


def explode_markets(df: DataFrame) -> DataFrame:
    """Explode to one row per market (``country_code``) that includes ``user_country_code``."""
    markets = explode(places.market_codes("user_country_code"))
    return df.withColumn("country_code", markets).drop("user_country_code")


def explode_location_levels(df: DataFrame) -> DataFrame:
    """Explode each row into a ``country`` row (null region) and a ``region`` row if it has one."""
    levels = when(places.has_region(), lit(["country", "region"])).otherwise(
        lit(["country"])
    )
    region = when(col("place_level") == "region", col("region_dma_code"))
    return df.withColumn("place_level", explode(levels)).withColumn(
        "region_dma_code", region
    )


def filter_market(
    df: DataFrame, country: str, region: str | None = None, *, exclude: bool = False
) -> DataFrame:
    """Filter to rows in a country or region, or outside it if ``exclude`` is set.

    Rows where the comparison evaluates to null are dropped in both cases.
    """
    in_market = col("country_code") == country
    if region is not None:
        in_market &= col("region_dma_code") == region
    return df.filter(~in_market if exclude else in_market)
