"""Tests for model accuracy on held-out plays and for cold-start behaviour."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from playtrends.models import first_year, launches, next_week, spread
from playtrends.models.engagement import EngagementModel
from playtrends.plans.archive import first_dates
from playtrends.queries import models
from playtrends.queries.archive_sql import FIRST_STREAM_DATES, plays_with_age_sql
from playtrends.queries.defaults import REPORT_DATE
from playtrends.sources.inputs import Inputs
from tests.builders import DAY, day, create_df, inputs, play
from tests.compare import assert_same_rows, to_multiset, run_duckdb_sql

LAUNCH_CURVES_SQL = f"""
    SELECT isrc, [len([a FOR a IN ages IF a <= age]) / len(ages) FOR age IN range(28)] AS curve
    FROM (
        SELECT isrc, list(day_since_first_stream) AS ages FROM ({plays_with_age_sql()})
        WHERE first_stream_date BETWEEN DATE '2017-10-13' AND DATE '2017-11-24'
          AND day_since_first_stream BETWEEN 0 AND 27
        GROUP BY ALL HAVING count(*) >= 20
    ) ORDER BY isrc
"""
WEEK_OVER_WEEK_SQL = """
    SELECT isrc, count(*) FILTER (partition_date <= DATE '2017-12-14') AS streams_tw,
           count(*) - streams_tw AS actual_streams
    FROM plays WHERE isrc IS NOT NULL AND partition_date BETWEEN '2017-12-08' AND '2017-12-21'
    GROUP BY isrc HAVING streams_tw > 0
"""


def test_next_week_forecast_beats_naive_baseline(spark, sample):
    result = models.next_week_forecast(spark, sample("sf0.01")).toArrow()
    assert_same_rows(
        result.drop("predicted_streams"),
        run_duckdb_sql(sample("sf0.01"), WEEK_OVER_WEEK_SQL),
    )
    pdf = result.to_pandas()

    def rmsle(forecast):
        return math.sqrt(
            ((np.log1p(forecast) - np.log1p(pdf.actual_streams)) ** 2).mean()
        )

    assert len(pdf) >= 500 and pdf.isrc.is_unique
    assert (
        np.isfinite(pdf.predicted_streams).all() and (pdf.predicted_streams >= 0).all()
    )
    assert rmsle(pdf.predicted_streams) <= 0.9 * rmsle(pdf.streams_tw)


def test_breakouts_get_higher_probabilities(spark, sample):
    result = models.breakout_classifier(spark, sample("sf0.1")).toArrow()
    labels_sql = f"""
        SELECT isrc, streams_tw, 2 * actual_streams >= 3 * streams_tw AS broke_out
        FROM ({WEEK_OVER_WEEK_SQL}) WHERE streams_tw >= 5
    """
    assert_same_rows(
        result.drop("probability"), run_duckdb_sql(sample("sf0.1"), labels_sql)
    )
    pdf = result.to_pandas()
    positives, negatives = (
        pdf.probability[pdf.broke_out == label].to_numpy() for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 100
    assert pdf.probability.between(0, 1).all() and pdf.streams_tw.min() == 5
    assert (positives[:, None] > negatives).mean() >= 0.65


def test_features_do_not_leak_data_after_report_date(spark, awkward_folder):
    input_tables = Inputs(spark, awkward_folder)
    past_plays_df = input_tables.plays.where(col("partition_date") <= REPORT_DATE)
    past_history_df = input_tables.track_history.where(
        col("stream_date") <= REPORT_DATE
    )
    features_df = next_week.build_weekly_features(
        input_tables.plays, input_tables.track_history, REPORT_DATE
    )
    assert to_multiset(features_df) == to_multiset(
        next_week.build_weekly_features(past_plays_df, past_history_df, REPORT_DATE)
    )


def test_first_week_of_data_gives_neutral_predictions(spark):
    input_tables = inputs(
        spark, plays=[play("T1")] * 6 + [play(None)], track_history=[]
    )
    features_df = next_week.build_weekly_features(
        input_tables.plays, input_tables.track_history, DAY
    )
    assert next_week.forecast_next_week(features_df).collect() == [("T1", 6, 6.0)]
    assert next_week.predict_breakouts(features_df).collect() == [("T1", 6, 0.5)]


def test_training_includes_old_weeks_unless_unlabelled(spark):
    past_plays = (
        [play("old", on=-140)] * 3
        + [play("old", on=-133)] * 7
        + [play("lone", on=-70)] * 50
    )
    input_tables = inputs(spark, plays=past_plays + [play("T1")] * 3, track_history=[])
    (row,) = next_week.forecast_next_week(
        next_week.build_weekly_features(
            input_tables.plays, input_tables.track_history, DAY
        )
    ).collect()
    assert row.predicted_streams == pytest.approx(7)


def test_engagement_model_beats_source_rate_baseline(spark, sample):
    source_rates_sql = """
        SELECT stream_source,
               (count(*) FILTER (engagement_style = 'Lean Forward') + 1) / (count(*) + 2) AS rate
        FROM plays WHERE engagement_style IN ('Lean Forward', 'Lean Back')
        AND partition_date <= DATE '2017-12-14' GROUP BY ALL
    """
    pdf = models.engagement_style_model(spark, sample("sf0.01")).toPandas()
    pdf = pdf.merge(
        run_duckdb_sql(sample("sf0.01"), source_rates_sql).to_pandas(), how="left"
    )

    def total_squared_error(probability):
        return (
            pdf.forward_streams * (1 - probability) ** 2
            + pdf.back_streams * probability**2
        ).sum()

    assert pdf.forward_probability.between(0, 1).all()
    assert total_squared_error(pdf.forward_probability) < total_squared_error(
        pdf.rate.fillna(0.5)
    )


def test_engagement_model_handles_unseen_listeners_and_sources(spark):
    training_plays = [play(stream_source=None)] * 2 + [
        play(stream_source="", engagement_style="Lean Back")
    ]
    model = EngagementModel.fit(
        inputs(spark, plays=[*training_plays, play(engagement_style=None)]).plays
    )
    unseen_keys = [("new", None), (None, ""), ("new", "album")]
    predictions_df = model.predict(
        create_df(spark, "user_id string, stream_source string", unseen_keys)
    )
    expected = [
        (*key, probability)
        for key, probability in zip(unseen_keys, (3 / 4, 1 / 3, 1 / 2))
    ]
    assert_same_rows(predictions_df, create_df(spark, predictions_df.schema, expected))


def test_similar_releases_match_exact_nearest_neighbours(spark, sample):
    curves_pdf = run_duckdb_sql(sample("sf0.01"), LAUNCH_CURVES_SQL).to_pandas()
    curves = dict(zip(curves_pdf.isrc, curves_pdf.curve))
    rows = models.similar_releases(spark, sample("sf0.01")).collect()
    assert len(rows) == 5 * len(curves) > 0
    for isrc, rank, similar_isrc, distance in rows:
        exact_distances = {
            other: math.dist(curves[isrc], curves[other])
            for other in curves
            if other != isrc
        }
        assert distance == pytest.approx(exact_distances[similar_isrc], abs=1e-12)
        assert distance == pytest.approx(
            sorted(exact_distances.values())[rank - 1], abs=1e-9
        )


def test_clusters_are_compact_and_assign_releases_to_nearest_centroid(spark, sample):
    curves_pdf = run_duckdb_sql(sample("sf0.01"), LAUNCH_CURVES_SQL).to_pandas()
    pdf = models.release_curve_clusters(spark, sample("sf0.01")).sort("isrc").toPandas()
    shares = pdf[list(launches.WEEKLY_SHARE_COLUMNS)]
    np.testing.assert_allclose(
        shares.cumsum(axis=1), np.stack(curves_pdf.curve)[:, 6::7]
    )

    centroids = shares.groupby(pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(pdf.distance, distances[pdf.index, pdf.cluster_id])
    assert (pdf.distance <= distances.min(axis=1) + 0.01).all()
    assert (pdf.distance**2).sum() <= 0.6 * ((shares - shares.mean()) ** 2).sum().sum()


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_curves(spark, shapes):
    # Each release gets all its plays on the first day of one week, most often the first week.
    weeks = [*range(shapes), *[0] * 30 * bool(shapes)]
    rows = [
        (f"T{i}", 20, [0] * 7 * week + [20] * (28 - 7 * week))
        for i, week in enumerate(weeks)
    ]
    curves_df = create_df(
        spark, "isrc string, streams long, streams_to_date array<long>", rows
    )
    actual = to_multiset(
        launches.cluster_release_curves(curves_df), "cluster_id", "distance"
    )
    assert set(actual) == {(cluster_id, 0.0) for cluster_id in range(shapes)}


def test_forecast_beats_linear_baseline_with_calibrated_intervals(spark, sample):
    input_tables = Inputs(spark, sample("sf0.1"))
    cutoff = date(2017, 11, 9)
    forecast_df = first_year.forecast_first_year(
        input_tables.plays, first_dates(input_tables), cutoff, horizon_days=56
    )
    actuals_sql = f"""
        SELECT isrc, count(*) AS actual FROM ({plays_with_age_sql()})
        WHERE day_since_first_stream BETWEEN 0 AND 55 AND first_stream_date >= DATE '2017-10-13'
        GROUP BY ALL
    """
    pdf = forecast_df.toPandas().merge(
        run_duckdb_sql(sample("sf0.1"), actuals_sql).to_pandas()
    )

    def mean_abs_log_error(forecast):
        return np.abs(np.log(forecast / pdf.actual)).mean()

    assert len(pdf) > 500
    assert mean_abs_log_error(pdf.projected_streams) < mean_abs_log_error(
        pdf.streams_to_date * 56 / pdf.days_observed
    )
    assert pdf.projected_streams.between(pdf.projected_low, pdf.projected_high).all()
    assert (
        0.7 <= pdf.actual.between(pdf.projected_low, pdf.projected_high).mean() <= 0.95
    )


def test_prediction_intervals_are_calibrated_over_full_year(spark, sample):
    forecast_df = models.panel_first_year_forecast(
        spark, sample("sf0.1"), day=date(2016, 12, 1)
    )
    actuals_sql = f"""
        SELECT isrc, count(*) AS actual FROM release_plays JOIN ({FIRST_STREAM_DATES}) USING (isrc)
        WHERE stream_date - first_stream_date BETWEEN 0 AND 364 GROUP BY ALL
    """
    pdf = forecast_df.toPandas().merge(
        run_duckdb_sql(sample("sf0.1"), actuals_sql).to_pandas()
    )
    forecasts = (pdf.projected_streams, pdf.streams_to_date * 365 / pdf.days_observed)
    errors = [np.abs(np.log(forecast / pdf.actual)).mean() for forecast in forecasts]
    assert len(pdf) > 500 and errors[0] < 0.6 * errors[1]
    assert (
        0.7 <= pdf.actual.between(pdf.projected_low, pdf.projected_high).mean() <= 0.95
    )
    interval_ratio = pdf.projected_high / pdf.projected_low
    is_recent = pdf.days_observed < 14
    assert (
        interval_ratio[is_recent].median() > 2 * interval_ratio[~is_recent].median()
        and interval_ratio.median() < 2
    )


def test_forecast_covers_every_played_track_in_its_first_year(spark, sample):
    streams_to_date_sql = f"""
        SELECT isrc, count(*) AS streams_to_date FROM ({plays_with_age_sql()})
        WHERE day_since_first_stream >= 0 AND greatest(stream_date, partition_date) <= '2017-12-21'
          AND DATE '2017-12-21' - first_stream_date < 364
        GROUP BY ALL
    """
    result = models.first_year_forecast(spark, sample("sf0.01")).toArrow()
    expected = run_duckdb_sql(sample("sf0.01"), streams_to_date_sql)
    assert_same_rows(result.select(expected.column_names), expected)
    pdf = result.to_pandas()
    assert pdf.projected_streams.between(pdf.projected_low, pdf.projected_high).all()


def test_new_tracks_follow_historical_decay_curve_despite_missing_day(spark):
    def make_decaying_plays(isrc, start_offset, num_days):
        ages = (age for age in range(num_days) if start_offset + age != -3)
        return [
            play(isrc, on=start_offset + age)
            for age in ages
            for _ in range(320 >> age // 7)
        ]

    history = [
        ("old", day(-175)),
        ("new", day(-14)),
        ("newest", day(-5)),
        ("undated", None),
    ]
    plays = (
        make_decaying_plays("old", -175, 35)
        + make_decaying_plays("new", -14, 14)
        + make_decaying_plays("newest", -5, 5)
    )
    input_tables = inputs(
        spark, plays=[*plays, play("undated"), play(None)], track_history=history
    )
    rows = first_year.forecast_first_year(
        input_tables.plays, first_dates(input_tables), day(-1)
    ).collect()
    observed = {row.isrc: (row.days_observed, row.streams_to_date) for row in rows}
    assert observed == {"old": (48, 4340), "new": (13, 3200), "newest": (4, 1280)}
    for row in rows:
        if row.isrc != "old":
            assert row.projected_streams == pytest.approx(4340 + 330 * 20, rel=0.1)


def test_small_early_market_leads_large_late_market(spark):
    def make_country_plays(isrc, country, day_offset, num_plays):
        return [
            play(isrc, on=day_offset, user_country_code=country, user_dma_number=None)
        ] * num_plays

    rows = [play(None), play(user_country_code=None)]
    for isrc in map(str, range(30)):
        rows += (
            make_country_plays(isrc, "US", -21, 1)
            + make_country_plays(isrc, "IS", -20, 10)
            + make_country_plays(isrc, "US", -10, 99)
        )
    lead_times_df = spread.compute_market_lead_times(
        spread.aggregate_weekly_market_plays(inputs(spark, plays=rows).plays, DAY)
    )
    lead_days = {row.country_code: row.lead_days for row in lead_times_df.collect()}
    assert 7 < lead_days["IS"] < 10 and lead_days == {
        "IS": lead_days["IS"],
        "US": pytest.approx(-lead_days["IS"]),
    }


@pytest.fixture(scope="module")
def planted_spread(spark):
    """Return next-market predictions and the expected next countries for synthetic tracks.

    Each track spreads through one of two sequences of small markets before the large ones.
    """
    market_sequences = [["IS", "NO", "SE", "GB", "US"], ["NZ", "AU", "IE", "GB", "US"]]

    def make_market_play(isrc, day_offset, country):
        region_fields = (
            {}
            if country == "US"
            else dict(user_dma_number="", user_region_code=f"{country}1")
        )
        return play(isrc, on=day_offset, user_country_code=country, **region_fields)

    rows = [make_market_play("T0", -140, "NO")]
    next_countries = {}
    for i in range(120):
        isrc, sequence, start_week = f"T{i}", market_sequences[i % 2], -(i // 2 % 12)
        for week, country in enumerate(sequence[: 1 - start_week]):
            rows += [make_market_play(isrc, 7 * (start_week + week), country)] * (
                6 << week
            )
        if i and 1 - start_week < len(sequence):
            next_countries[isrc] = sequence[1 - start_week]
    weekly_df = spread.aggregate_weekly_market_plays(
        inputs(spark, plays=rows).plays, DAY
    )
    return spread.predict_next_markets(weekly_df, top_n=1).toPandas(), next_countries


@pytest.mark.parametrize("level", ["country", "region"])
def test_synthetic_spread_predictions_beat_largest_unreached_market_baseline(
    planted_spread, level
):
    pdf, next_countries = planted_spread
    pdf = pdf[(pdf.place_level == level) & pdf.isrc.isin(next_countries)]
    expected = pdf.isrc.map(next_countries)
    assert len(pdf) == 39
    assert (pdf.country_code == expected).mean() == 1 > 0.3 > (expected == "US").mean()


def test_predictions_exclude_market_reached_twenty_weeks_ago(planted_spread):
    pdf, _ = planted_spread
    assert set(pdf[pdf.isrc == "T24"].country_code) == {"NO"}
    assert len(t0_pdf := pdf[pdf.isrc == "T0"]) == 2 and "NO" not in set(
        t0_pdf.country_code
    )


def test_lead_times_cover_every_country_and_are_bounded(spark, sample):
    pdf = models.market_lead_times(spark, sample("sf0.01")).toPandas()
    assert (pdf.place_level == "country").sum() >= 25 and (
        pdf.lead_days.abs() < 28
    ).all()
    assert not pdf.duplicated(["country_code", "region_dma_code"]).any()


def test_predicted_markets_are_new_and_beat_random_baseline(spark, sample):
    arrivals_sql = """
        SELECT isrc, user_country_code AS country_code, min(partition_date) AS arrived FROM plays
        WHERE partition_date <= DATE '2017-12-21' GROUP BY ALL
    """
    arrivals_pdf = run_duckdb_sql(sample("sf0.1"), arrivals_sql).to_pandas()
    predictions_df = models.leading_markets(spark, sample("sf0.1")).where(
        "place_level = 'country'"
    )
    pdf = predictions_df.toPandas().merge(arrivals_pdf, how="left")
    is_reached = pdf.arrived.notna()
    assert (pdf.arrived[is_reached] > REPORT_DATE).all()

    scored_arrivals_pdf = arrivals_pdf[arrivals_pdf.isrc.isin(pdf.isrc)]
    num_new_arrivals = (scored_arrivals_pdf.arrived > REPORT_DATE).sum()
    random_hit_rate = num_new_arrivals / (
        25 * pdf.isrc.nunique() - (len(scored_arrivals_pdf) - num_new_arrivals)
    )
    assert is_reached.mean() > 1.5 * random_hit_rate
    assert is_reached.mean() == pytest.approx(pdf.arrival_probability.mean(), abs=0.08)


def test_panel_predictions_beat_largest_unreached_regions_baseline(spark, sample):
    arrivals_sql = """
        SELECT isrc, user_dma_number || user_region_code AS region_dma_code,
               min(stream_date) AS arrived, count(*) AS streams
        FROM release_plays WHERE stream_date <= DATE '2017-12-21' AND region_dma_code <> ''
        GROUP BY ALL
    """
    arrivals_pdf = run_duckdb_sql(sample("sf0.1"), arrivals_sql).to_pandas()
    arrival_dates = dict(
        zip(zip(arrivals_pdf.isrc, arrivals_pdf.region_dma_code), arrivals_pdf.arrived)
    )
    regions_by_size = (
        arrivals_pdf.groupby("region_dma_code")
        .streams.sum()
        .sort_values(ascending=False)
        .index
    )
    predictions_df = models.panel_leading_markets(spark, sample("sf0.1")).where(
        "place_level = 'region'"
    )
    predicted_pairs = list(to_multiset(predictions_df, "isrc", "region_dma_code"))
    baseline_pairs = [
        (isrc, region)
        for isrc in dict(predicted_pairs)
        for region in [
            r
            for r in regions_by_size
            if arrival_dates.get((isrc, r), date.max) > REPORT_DATE
        ][:3]
    ]

    def hit_rate(pairs):
        return np.mean(
            [arrival_dates.get(pair, date.min) > REPORT_DATE for pair in pairs]
        )

    assert hit_rate(predicted_pairs) > 1.5 * hit_rate(baseline_pairs)
