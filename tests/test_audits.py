"""Tests that audits detect injected errors, pass on valid data, and sort their reports."""

from __future__ import annotations

from collections import Counter

from playtrends.plans import input_audits, output_audits
from playtrends.plans.feeds import FEED_B
from playtrends.plans.velocity import build_velocity_base
from tests.builders import DAY, day, create_df, inputs, play
from tests.compare import to_multiset

CHART_SCHEMA = "country_code string, rank_lw long, streams_lw long"


def audit_us_rank_ties(spark, ranks):
    rows = [("US", *rank) for rank in ranks] + [("GB", 1, 9)] * 2
    return output_audits.audit_rank_ties(create_df(spark, CHART_SCHEMA, rows), "US")


def test_ties_are_reported_with_new_entries_first(spark):
    ties_df = audit_us_rank_ties(
        spark, [(1, 9)] * 2 + [(3, 5)] + [(4, 2)] * 3 + [(None, None)] * 2
    )
    assert output_audits.sort_tie_report(ties_df).collect() == [
        (None, None, 2),
        (4, 2, 3),
        (1, 9, 2),
    ]


def test_baseline_comparison_lists_only_differences(spark):
    common_ranks = [(None, None)] * 2
    actual_df = audit_us_rank_ties(spark, common_ranks + [(1, 9)] * 2 + [(3, 5)] * 2)
    baseline_df = audit_us_rank_ties(spark, common_ranks + [(1, 9)] * 3 + [(3, 5)])
    diff_df = output_audits.compare_to_baseline(actual_df, baseline_df)
    assert to_multiset(diff_df) == Counter([(1, 9, 2, 3), (3, 5, 2, None)])
    assert output_audits.compare_to_baseline(actual_df, actual_df).isEmpty()


def test_daily_counts_are_sorted_by_date_and_omit_missing_dates(spark):
    df = create_df(spark, "report_date date", [(day(n),) for n in (2, 0, 2, -1)])
    counts = output_audits.count_rows_by_date({"b": df, "a": df}, DAY).collect()
    assert counts == [
        (table, *count) for table in "ab" for count in ((DAY, 1), (day(2), 2))
    ]


def test_partition_readiness_uses_half_open_date_range(spark):
    plays_df = inputs(spark, plays=[play(on=n) for n in (-1, 0, 0, 2)]).plays
    readiness_df = input_audits.check_partition_readiness(plays_df, day(0), day(2))
    assert to_multiset(readiness_df) == Counter([(day(0), 2, True), (day(1), 0, False)])
    assert input_audits.check_partition_readiness(plays_df, day(2), day(0)).isEmpty()


def test_reconciliation_detects_duplicate_lookup_row(spark):
    sources = inputs(
        spark,
        plays_postal=[
            (DAY, "T1", "US", "", "once", ""),
            (DAY, "T2", "US", "", "twice", ""),
        ],
        country_subdivision=[],
        zip_to_dma=[
            ("US", postcode, "803", "Area") for postcode in ("once", "twice", "twice")
        ],
    )
    mismatches_df = output_audits.reconcile_market_totals(
        build_velocity_base(FEED_B, sources, [DAY])
    )
    assert to_multiset(
        mismatches_df, "isrc", "global_streams", "local_streams"
    ) == Counter([("T2", 1, 2)])


def test_reports_reason_for_each_catalog_gap(spark):
    reasons = {"absent": "not_in_catalog", "untitled": "no_title", "split": "no_artist"}
    sources = inputs(
        spark,
        plays=[play(isrc) for isrc in (*reasons, "sound")],
        plays_postal=[],
        track_resource=[
            ("untitled", 1, 1, None),
            ("split", 1, 1, None),
            ("split", 2, 1, "Title"),
            ("sound", 1, None, ""),
        ],
        artist_name=[(1, ""), (2, None)],
    )
    gaps_df = input_audits.find_catalog_coverage_gaps(sources)
    assert to_multiset(gaps_df, "isrc", "reason") == Counter(reasons.items())
