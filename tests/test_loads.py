"""Tests for incremental loads, load recovery and partner data ingestion."""

from __future__ import annotations
from datetime import timedelta

import pytest

from playtrends.functions.dates import EPOCH
from playtrends.jobs import incremental
from playtrends.sources.schemas import PLAYS, SchemaError
from playtrends.sources.tables import Table
from tests.builders import (
    SimulatedCrash,
    list_data_files,
    day,
    create_df,
    inputs,
    noon,
    play,
    inject_crash,
)
from tests.compare import assert_same_rows

CONFIRMED_AT = noon(5) + timedelta(microseconds=1)
OLD_PLAYS = [play(on=0), play(on=1, load_datetime=CONFIRMED_AT), play(stream_date=None)]
NEW_PLAYS = [
    play(on=1, load_datetime=CONFIRMED_AT + timedelta(microseconds=1)),
    play(on=9, stream_date=day(2)),
    play(on=9, stream_date=None),
    play(on=9, stream_date=day(2)),
]


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "plays"), PLAYS, "stream_date")


def test_incremental_load_appends_only_rows_after_watermark(spark, target):
    assert incremental.read_watermark(target) == EPOCH
    incremental.append_incremental(create_df(spark, PLAYS, OLD_PLAYS), target)
    assert incremental.read_watermark(target) == CONFIRMED_AT
    initial_files = list_data_files(target)

    source_df = create_df(
        spark, PLAYS, [*OLD_PLAYS, *NEW_PLAYS, play(load_datetime=None)]
    )
    incremental.append_incremental(source_df, target, confirmed=CONFIRMED_AT)
    incremental.append_incremental(source_df, target)
    assert_same_rows(target.read(), create_df(spark, PLAYS, OLD_PLAYS + NEW_PLAYS))
    assert initial_files < list_data_files(target)


def test_append_is_rejected_after_partial_load(spark, target):
    target.replace(create_df(spark, PLAYS, OLD_PLAYS + NEW_PLAYS[1:3]))
    initial_files = list_data_files(target)
    with pytest.raises(incremental.PartialLoadError) as exc_info:
        incremental.append_incremental(
            create_df(spark, PLAYS, OLD_PLAYS + NEW_PLAYS),
            target,
            confirmed=CONFIRMED_AT,
        )
    assert exc_info.value.days == [None, day(2)]
    assert list_data_files(target) == initial_files


@pytest.mark.parametrize("stopped_in", ["_overwrite_listed", "append"])
def test_interrupted_recovery_succeeds_on_retry(spark, target, monkeypatch, stopped_in):
    source_df = create_df(spark, PLAYS, OLD_PLAYS + NEW_PLAYS)
    target.replace(create_df(spark, PLAYS, OLD_PLAYS + NEW_PLAYS[:3]))
    unaffected_files = list_data_files(target, day(0))
    inject_crash(monkeypatch, stopped_in, target)
    with pytest.raises(SimulatedCrash):
        incremental.recover_interrupted_load(source_df, target, CONFIRMED_AT)
    incremental.recover_interrupted_load(source_df, target, CONFIRMED_AT)
    assert_same_rows(target.read(), source_df)
    assert list_data_files(target, day(0)) == unaffected_files
