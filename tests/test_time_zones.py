"""Times carry no zone: results do not change with the session time zone."""

from __future__ import annotations

import datetime

import pytest

from rxledger.functions import epoch_millis, month_start, week_start
from rxledger.operators.reversals import reversal_lag_by_drug
from rxledger.schemas import CLAIMS_SCHEMA, REVERSALS_SCHEMA


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_millis_and_calendar_fields_ignore_the_session_zone(new_york):
    # 02:30 on 2024-03-10 does not exist in New York; as a zone-less time it is valid.
    times = [datetime.datetime(2024, 3, 10, 2, 30), datetime.datetime(2024, 11, 3, 1, 30), datetime.datetime(1969, 12, 31, 23, 59, 59)]
    df = new_york.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(epoch_millis("t").alias("ms"), week_start("t").alias("w"), month_start("t").alias("m")).collect()
    epoch = datetime.datetime(1970, 1, 1)
    assert [r.ms for r in rows] == [int((t - epoch).total_seconds() * 1000) for t in times]
    assert [r.w for r in rows] == [(t - datetime.timedelta(days=t.weekday())).date() for t in times]
    assert [r.m for r in rows] == [t.date().replace(day=1) for t in times]


def test_reversal_lag_across_a_daylight_saving_change(new_york):
    # Made-up claim and reversal one wall-clock day apart across the spring change.
    claims = new_york.createDataFrame(
        [("c1", "D1", "001", 1.0, 1.0, datetime.datetime(2024, 3, 9, 2, 30), "a")], CLAIMS_SCHEMA
    )
    reversals = new_york.createDataFrame(
        [("r1", "c1", datetime.datetime(2024, 3, 10, 2, 30), "r")], REVERSALS_SCHEMA
    )
    row = reversal_lag_by_drug(claims, reversals).collect()[0]
    assert (row.pairs, row.min_lag, row.max_lag, row.mean_lag) == (1, 86400, 86400, 86400.0)
