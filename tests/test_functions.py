"""Column expressions against their Python definitions and edge cases."""

from __future__ import annotations

import datetime as dt
import random
import zoneinfo

import pytest

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from rewardlens.functions import parse
from rewardlens.functions import (
    READER_NULL_TOKENS,
    first_integer,
    format_timestamp,
    lenient_integer,
    null_tokens,
    parse_boolean,
    parse_naive_date,
    parse_utc,
    strict_integer,
    title_case,
    to_local_time,
    utc_text,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


NAME_ALPHABET = "abcxyzABCXYZ  '-.09ıİéÉñÑöÖçÇşŞ7"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=NAME_ALPHABET, max_size=24), min_size=1, max_size=40))
def test_title_case_matches_python(spark, texts):
    assert one_col(spark, texts, title_case) == [t.title() for t in texts]


def test_title_case_examples(spark):
    values = ["7ab41c9", "o'neil-ba 2nd", "rı", "USER SIGN UP", " Lead", "New ", None, ""]
    assert one_col(spark, values, title_case) == ["7Ab41C9", "O'Neil-Ba 2Nd", "Rı", "User Sign Up", " Lead",
                                                   "New ", None, ""]
    once = one_col(spark, values, title_case)
    assert one_col(spark, once, title_case) == once


def test_null_tokens_are_exact(spark):
    values = ["", "null", "NULL", "Null", " null", "N/A", "x", None]
    assert one_col(spark, values, null_tokens) == [None, None, None, "Null", " null", "N/A", "x", None]
    reader = one_col(spark, list(READER_NULL_TOKENS) + ["none", "NA "], lambda c: null_tokens(c, READER_NULL_TOKENS))
    assert reader == [None] * len(READER_NULL_TOKENS) + ["none", "NA "]


def test_parse_utc(spark):
    values = ["2024-01-01T10:00:00Z", "2024-01-01 10:00:00+07:00", "2024-01-01T10:00:00.55Z",
              "2024-01-01T10:00:00.123456Z", "2024-01-01T10:00:00", "2024-02-30T10:00:00Z", "31/05/2024 10:00",
              "12:30:00", "not-a-date", "N/A", "0", "2024-01-01T10:00:00.1234567Z", " 2024-01-01T10:00:00Z", None]
    got = one_col(spark, values, parse_utc)
    assert got[:5] == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 10, 0, 0, 550000),
                       dt.datetime(2024, 1, 1, 10, 0, 0, 123456), dt.datetime(2024, 1, 1, 10)]
    assert got[5:] == [None] * 9


def test_parse_naive_date(spark):
    got = one_col(spark, ["2024-12-31", "2024-13-01", "2025-06-31", "31-12-2025", "unknown", None], parse_naive_date)
    assert got == [dt.datetime(2024, 12, 31), None, None, None, None, None]


def test_integers(spark):
    assert one_col(spark, ["7 days", "-3 days", "1.5 days", " 60 hari ", "free month", None], first_integer) == \
        [7, 3, 1, 60, None, None]
    assert one_col(spark, ["2", "2.0", "x1", "2.5", "-4", "1e2", "+3", "abc", None], lenient_integer) == \
        [2, 2, None, None, -4, 100, 3, None, None]
    assert one_col(spark, ["1", "-9", None], strict_integer) == [1, -9, None]


@pytest.mark.parametrize("junk", ["x", "2.0", " 5", "99999999999999999999"])
def test_strict_integer_fails_the_job(spark, junk):
    with pytest.raises(Exception, match="not an integer"):
        one_col(spark, ["1", junk], strict_integer)


def test_parse_boolean(spark):
    values = ["true", "TRUE", "False", "fAlSe", "yes", "0", "1", "t", " true", None]
    assert one_col(spark, values, parse_boolean) == [True, True, False, False, None, None, None, None, None, None]


def test_local_time_matches_zoneinfo(spark):
    rng = random.Random(7)
    zones = ["Asia/Jakarta", "Asia/Makassar", "Asia/Jayapura", "America/New_York", "Europe/Amsterdam",
             "Australia/Lord_Howe", "ROC"]
    rows = []
    for i in range(300):
        ts = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.randrange(0, 3 * 365 * 86400),
                                                                              microseconds=rng.randrange(0, 10**6))
        rows.append((i, ts.replace(tzinfo=None), zones[i % len(zones)]))
    df = spark.createDataFrame(rows, "i int, ts timestamp, z string")
    got = {r[0]: r[1] for r in df.select("i", to_local_time("ts", "z")).collect()}
    for i, ts, z in rows:
        want = ts.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(z)).replace(tzinfo=None)
        assert got[i] == want, (ts, z)


def test_bad_zones_give_null(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), z) for z in
                                ["Bad/Zone", "WITA", "asia/jakarta", "+07:00", "WIB", "Asia/Jakata", "Null", None]],
                               "ts timestamp, z string")
    assert [r[0] for r in df.select(to_local_time("ts", "z")).collect()] == [None] * 8


def test_formatting_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 59, 999000),)], "w timestamp_ntz")
    utc = spark.createDataFrame([("2024-03-10T07:30:59.999Z",)], "s string").select(parse_utc("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(format_timestamp("w")).first()[0] == "2024-03-10 02:30:59"
        assert utc.select(utc_text("ts")).first()[0] == "2024-03-10 07:30:59"
        assert utc.select(to_local_time("ts", F.lit("Asia/Jakarta"))).first()[0] == \
            dt.datetime(2024, 3, 10, 14, 30, 59, 999000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_numbers_and_dates_refuse_line_breaks_and_tiny_fractions(spark):
    cases = {"2.0": 2, "5\n": None, "1e-20": None, "2.0000000000000000001": None, "120e-1": 12, "-3.50e1": -35, "0.00": 0,
             "1e3": 1000, "1e99": None, "x": None, "100": 100, "1.5": None, "+7.": 7, "1e999999999999999999999": None}
    rows = spark.createDataFrame(list(cases.items()), "text string, wanted long")
    assert all(r["wanted"] == r["found"] for r in rows.withColumn("found", parse.lenient_integer("text")).collect())
    late = spark.createDataFrame([("2024-01-02\n", "2024-01-02T03:04:05Z\n")], "day string, instant string")
    assert late.select(parse.parse_naive_date("day"), parse.parse_utc("instant")).first() == (None, None)
