"""Scalar column builders on small hand-made values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from supportlens.functions.fields import custom_field_shape, custom_field_value
from supportlens.functions.formatting import format_hours, format_percentage, round_hours
from supportlens.functions.timestamps import (
    as_ntz,
    previous_calendar_week,
    trailing_week,
    utc_time,
    wall_clock,
    week_start,
)

CUSTOM_FIELDS = [
    ('[{"id":1,"value":"x"},{"id":42,"value":"teams"}]', "teams", "list"),
    ('{"id":42,"value":"teams"}', "teams", "object"),
    ('{"id":1,"value":"teams"}', None, "object"),
    ('[7,{"id":42,"value":"teams"}]', "teams", "list"),
    ('[{"id":42,"value":null},{"id":42,"value":"teams"}]', None, "list"),
    ('[{"id":"42","value":"teams"}]', None, "list"),
    ("[]", None, "list"),
    ('"junk"', None, "scalar"),
    ("null", None, "null"),
    (None, None, "missing"),
    ("{broken", None, "invalid"),
    ('[{"id":42.0,"value":"d"}]', None, "list"),
    ('[\n {\n  "id": 42,\n  "value": " teams"\n }\n]', " teams", "list"),
    ('["note", {"id": 42, "value": "Enterprise"}]', "Enterprise", "list"),
    ("7", None, "scalar"),
]


def test_custom_field_value_and_shape(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CUSTOM_FIELDS], "cf string")
    got = df.select(custom_field_value("cf", 42).alias("v"), custom_field_shape("cf").alias("s")).collect()
    assert [(r.v, r.s) for r in got] == [(v, s) for _, v, s in CUSTOM_FIELDS]


@pytest.mark.parametrize(
    "value, shown",
    [(3.125, "3.12"), (2.675, "2.67"), (0.025, "0.03"), (0.015, "0.01"), (1234.5, "1234.50"), (None, "Not Rated")],
)
def test_two_decimal_rounding_matches_binary_half_even(spark, value, shown):
    row = spark.createDataFrame([(value,)], "x double").select(
        format_hours(F.col("x")).alias("h"), format_percentage(F.col("x")).alias("p"), round_hours(F.col("x")).alias("r")
    ).first()
    assert row.h == shown
    assert row.p == (shown if value is None else shown + "%")
    assert row.r == (None if value is None else float(shown))


def test_time_readings(spark):
    df = spark.createDataFrame(
        [("2024-07-08T11:28:54Z",), ("2024-07-08T11:28:54-05:00",), ("2024-07-08T11:28:54",), ("garbage",), (None,)],
        "t string",
    )
    rows = df.select(wall_clock("t").alias("w"), utc_time("t").alias("u")).collect()
    d = dt.datetime(2024, 7, 8, 11, 28, 54)
    assert [r.w for r in rows] == [d, d, d, None, None]
    assert [r.u for r in rows] == [d, dt.datetime(2024, 7, 8, 16, 28, 54), d, None, None]


def test_utc_time_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.createDataFrame([("2024-07-08T11:28:54",)], "t string").select(utc_time("t").alias("u")).first()
        assert row.u == dt.datetime(2024, 7, 8, 11, 28, 54)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_window_bounds(spark):
    row = spark.range(1).select(
        *trailing_week(as_ntz(dt.datetime(2025, 3, 31))),
        *previous_calendar_week(as_ntz(dt.datetime(2025, 3, 31))),
        *previous_calendar_week(as_ntz(dt.datetime(2025, 4, 2, 9, 30))),
        week_start(as_ntz(dt.datetime(2025, 3, 30, 23, 59))),
    ).first()
    assert tuple(row) == (
        dt.datetime(2025, 3, 24),
        dt.datetime(2025, 3, 31),
        dt.datetime(2025, 3, 24),
        dt.datetime(2025, 3, 30),
        dt.datetime(2025, 3, 24, 9, 30),
        dt.datetime(2025, 3, 30, 9, 30),
        dt.datetime(2025, 3, 24),
    )


def test_append_batches_fills_missing_fields(spark):
    from supportlens.sources.logs import append_batches

    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([(2,)], "id bigint")
    rows = sorted(tuple(r) for r in append_batches(a, b).collect())
    assert rows == [(1, "x"), (2, None)]


def test_order_snapshot_puts_null_times_last(spark):
    from supportlens.operators.snapshot import order_snapshot

    df = spark.createDataFrame(
        [(3, None), (2, dt.datetime(2024, 1, 2)), (1, dt.datetime(2024, 1, 2)), (4, dt.datetime(2024, 1, 1))],
        "ticket_id bigint, updated_at timestamp_ntz",
    )
    assert [r.ticket_id for r in order_snapshot(df).collect()] == [4, 1, 2, 3]


def test_text_after_a_json_value_is_invalid(spark):
    """Custom fields that were made up with broken ends."""
    texts = ['[{"id": 5, "value": "teams"}] junk', "1 2", "1, 2", "", '{"id": 5, "value": "a"} ]', ' [{"id": 5, "value": "teams"}] ', "3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(custom_field_value("t", 5), custom_field_shape("t")).collect()
    assert [tuple(r) for r in got] == [(None, "invalid")] * 5 + [("teams", "list"), (None, "scalar")]


def test_dates_without_a_time_are_utc_and_unreadable_times_lose(spark):
    from supportlens.functions.timestamps import utc_time
    from supportlens.operators.latest import latest_per_key

    # Made-up versions of one record; the last time is broken on purpose.
    rows = [(1, "2024-07-08", 1, 0), (1, "2024-07-07T20:00:00-03:00", 2, 0), (1, "soon", 3, 0)]
    versions = spark.createDataFrame(rows, "id long, updated_at string, page_seq long, page_pos int")
    assert [str(r[0]) for r in versions.select(utc_time("updated_at")).collect()] == ["2024-07-08 00:00:00", "2024-07-07 23:00:00", "None"]
    assert [r.page_seq for r in latest_per_key(versions, "id").collect()] == [1]
