"""Column expressions for countries, regions, US market areas (DMAs) and the two global markets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substring,
    when,
)

HOME_COUNTRY = "US"

# Pseudo-country codes and names for the two global markets.
GLOBAL_CODE, GLOBAL_NAME = "XX", "Global"
ABROAD_CODE = "EX-US"
ABROAD_NAME = "Global Ex-U.S."

# Non-US countries with region charts in feed A.
REGION_CHART_COUNTRIES = tuple("AR AU BE BR DE DK ES FI FR GB IT MX NL NO SE".split())


def region_key(
    dma_column: str, region_column: str, *, null_as_empty: bool = False
) -> Column:
    """Concatenate the DMA and region; null if either is null, unless ``null_as_empty`` is set."""
    return (
        concat_ws("", dma_column, region_column)
        if null_as_empty
        else concat(dma_column, region_column)
    )


def has_region() -> Column:
    """Check whether ``region_dma_code`` is non-empty."""
    return col("region_dma_code") != ""


def region_matches_country() -> Column:
    """Check whether the region starts with a digit (US DMAs) or its country code (non-US)."""
    country = col("country_code")
    region = col("region_dma_code")
    starts_with_digit = substring(region, 1, 1).between("0", "9")
    return when(country == HOME_COUNTRY, starts_with_digit).otherwise(
        region.startswith(country)
    )


def has_trusted_region() -> Column:
    """Check whether a feed A region matches its country and that country has region charts."""
    return (
        col("country_code").isin(HOME_COUNTRY, *REGION_CHART_COUNTRIES)
        & region_matches_country()
    )


def is_country_code(column: str) -> Column:
    """Check whether a code consists of exactly two uppercase letters."""
    return col(column).rlike(r"\A[A-Z]{2}\z")


def is_country(column: str = "country_code") -> Column:
    """Check whether a code is a country rather than a global market; null if the code is null."""
    return ~col(column).isin(GLOBAL_CODE, ABROAD_CODE)


def market_codes(column: str) -> Column:
    """Return the market codes a country rolls up to. A null country maps to Global only."""
    ex_us_code = when(col(column) != HOME_COUNTRY, ABROAD_CODE)
    markets = array_distinct(
        array(lit(GLOBAL_CODE), column, coalesce(ex_us_code, column))
    )
    return when(col(column).isNull(), array(lit(GLOBAL_CODE))).otherwise(markets)
