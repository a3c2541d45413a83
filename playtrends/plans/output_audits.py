"""Output data quality checks: stage completeness and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, count, lit, when

from playtrends.functions.places import (
    ABROAD_CODE,
    GLOBAL_CODE,
    HOME_COUNTRY,
    is_country,
)
from playtrends.operators.ages import (
    AGE_COLUMN,
    FIRST_YEAR_AGES,
    MAX_ARCHIVED_AGE,
    with_track_age,
)
from playtrends.operators.catalog import IDENTITY_KEY
from playtrends.operators.joins import join_null_safe
from playtrends.operators.markets import COUNTRY_COLUMNS, filter_market
from playtrends.operators.partitions import scan_partition_range, scan_partitions
from playtrends.operators.rows import (
    count_plays,
    find_duplicate_keys,
    sum_streams_where,
    union_labelled,
)
from playtrends.plans.feeds import Feed
from playtrends.plans.velocity import (
    trending_countries,
    trending_regions,
    build_velocity_base,
)
from playtrends.session import checkpointed
from playtrends.sources.inputs import Inputs

TIE = ("rank_lw", "streams_lw")


def count_rows_by_stage(
    stages: Mapping[str, DataFrame], report_date: date
) -> DataFrame:
    """Count rows per ``stage`` for a report date, including stages with no rows."""
    counts = {
        stage: scan_partitions(df, [report_date], "report_date").agg(
            count("*").alias("row_count")
        )
        for stage, df in stages.items()
    }
    return union_labelled(counts, "stage").select(
        lit(report_date).alias("report_date"), "*"
    )


def count_rows_by_date(tables: Mapping[str, DataFrame], since: date) -> DataFrame:
    """Count rows per ``chart_table`` and report date, sorted to expose missing or incomplete days."""
    dates = {name: df.select("report_date") for name, df in tables.items()}
    recent = scan_partition_range(
        union_labelled(dates, "chart_table"), since, None, "report_date"
    )
    counts = recent.groupBy("chart_table", "report_date").agg(
        count("*").alias("row_count")
    )
    return counts.orderBy("chart_table", "report_date")


def audit_rank_ties(
    chart: DataFrame, country: str, region: str | None = None
) -> DataFrame:
    """Find ties in last week's ranks for one market; new entries form a single null group."""
    return find_duplicate_keys(filter_market(chart, country, region), TIE, "tied_rows")


def audit_market_ties(
    feed: Feed, inputs: Inputs, day: date, country: str, region: str
) -> DataFrame:
    """Run ``audit_rank_ties`` for a country and one of its regions, labelled by ``chart``.

    Markets are ranked independently, so only these two charts are built and only the plays they
    need are read.
    """
    if country not in (GLOBAL_CODE, ABROAD_CODE):
        plays = getattr(inputs, feed.table).filter(col("user_country_code") == country)
        inputs = inputs.replace(**{feed.table: plays})
    base = build_velocity_base(feed, inputs, [day])
    country_base = checkpointed(filter_market(base, country))
    country_chart = trending_countries(feed, country_base)
    region_chart = trending_regions(feed, filter_market(country_base, country, region))
    ties = {
        "countries": audit_rank_ties(country_chart, country),
        "regions": audit_rank_ties(region_chart, country, region),
    }
    return union_labelled(ties, "chart")


def sort_tie_report(ties: DataFrame, *label_columns: str) -> DataFrame:
    """Sort tie groups by market, then by last week's plays ascending with new entries first."""
    return ties.orderBy(*label_columns, asc_nulls_first("streams_lw"))


def compare_to_baseline(
    actual: DataFrame, expected: DataFrame, label_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the tie groups that differ between two runs of ``audit_rank_ties``."""
    joined = join_null_safe(
        actual.withColumnRenamed("tied_rows", "n_actual"),
        expected.withColumnRenamed("tied_rows", "n_expected"),
        [*label_columns, *TIE],
        "full",
    )
    return joined.filter(~col("n_actual").eqNullSafe(col("n_expected")))


def diff_chart_versions(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two versions of a country chart."""
    join_keys = [*IDENTITY_KEY, *COUNTRY_COLUMNS]
    published_columns = ["published_streams", "published_rank"]
    current_columns = ["current_streams", "current_rank"]
    joined = join_null_safe(
        published.select(*join_keys, "streams_tw", "rank_tw").toDF(
            *join_keys, *published_columns
        ),
        current.select(*join_keys, "streams_tw", "rank_tw").toDF(
            *join_keys, *current_columns
        ),
        join_keys,
        "full",
    )
    change_type = (
        when(col("published_rank").isNull(), "added")
        .when(col("current_rank").isNull(), "removed")
        .otherwise("changed")
    )
    changes = joined.filter(
        ~array(*published_columns).eqNullSafe(array(*current_columns))
    )
    return changes.select(
        *join_keys,
        change_type.alias("change_type"),
        *published_columns,
        *current_columns,
    )


def reconcile_market_totals(base: DataFrame) -> DataFrame:
    """Find tracks whose local and global totals differ, e.g. because a lookup join fans out."""
    country = col("country_code")
    conditions = {
        "global_streams": country == GLOBAL_CODE,
        "local_streams": is_country() | country.isNull(),
        "ex_us_streams": country == ABROAD_CODE,
        "local_ex_us_streams": is_country() & (country != HOME_COUNTRY),
    }
    totals = base.groupBy(*IDENTITY_KEY, "week").agg(*sum_streams_where(conditions))
    return totals.filter(
        "local_streams != global_streams OR local_ex_us_streams != ex_us_streams"
    )


def reconcile_archive(plays: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Count each day's plays that are archived, or excluded for an unknown or over-limit track age."""
    daily = count_plays(plays, "isrc", "stream_date")
    age = col(AGE_COLUMN)
    conditions = {
        "no_age": age.isNull(),
        "too_old": age > MAX_ARCHIVED_AGE,
        "archived": age <= MAX_ARCHIVED_AGE,
        "archived_by_age": age.between(FIRST_YEAR_AGES[0], FIRST_YEAR_AGES[-1]),
    }
    with_age = with_track_age(daily.join(first_dates, "isrc", "left"))
    return with_age.groupBy("stream_date").agg(
        F.sum("streams").alias("streams"), *sum_streams_where(conditions)
    )
