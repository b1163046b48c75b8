"""Parsing and formatting expressions on small made-up values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leaselens.functions import (
    fold,
    ip_from_text,
    ip_text,
    is_named,
    lease_time_from_text,
    mac_hex,
)


def one(spark, col, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(col.alias("x")).first().x


def test_ip_round_trip(spark):
    assert one(spark, ip_from_text("v"), "192.168.1.5") == 3232235781
    assert one(spark, ip_text("v"), 3232235781, "long") == "192.168.1.5"
    assert one(spark, ip_from_text("v"), " 10.0.0.2\t") == 167772162
    assert one(spark, ip_text("v"), None, "long") is None


def test_invalid_ips(spark):
    for bad in ["10.0.0.256", "10.0.0", "1.2.3.4.5", "a.b.c.d", "", None, "10.0.0.-1", "1000.1.1.1"]:
        assert one(spark, ip_from_text("v"), bad) is None, bad


def test_lease_time_text(spark):
    assert one(spark, lease_time_from_text("v"), "Mon Mar  4 09:00:00 2024\n") == dt.datetime(2024, 3, 4, 9)
    assert one(spark, lease_time_from_text("v"), "  Wed Mar 12 15:27:57 2025 ") == dt.datetime(2025, 3, 12, 15, 27, 57)
    for bad in ["soon", "", "never\n", "2025-13-01 00:00:00\n", "Mon Foo  4 09:00:00 2024",
                "Thu Feb 30 10:00:00 2024", "Mar 4 09:00:00 2024"]:
        assert one(spark, lease_time_from_text("v"), bad) is None, bad


def test_fold_and_named(spark):
    assert one(spark, fold("v"), "BLANK  ") == "blank"
    df = spark.createDataFrame(
        [("blank", None), ("Blank ", None), (None, None), ("tv", None), ("blank", ""), (None, "x")],
        "hostname string, display_name string")
    got = [r.x for r in df.select(is_named().alias("x")).collect()]
    assert got == [False, False, False, True, True, True]


def test_mac_hex(spark):
    assert one(spark, mac_hex("v"), "0e:ff:a0:00:00:01 ") == "0EFFA0000001"
    assert one(spark, mac_hex("v"), "blank") is None
    assert one(spark, F.col("v"), "x") == "x"


def test_wall_clock_kept_in_any_session_zone(spark):
    from leaselens.functions import wall_hour

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York (clocks jump forward)
        df = spark.createDataFrame([("Sun Mar 10 02:30:00 2024",)], "v string")
        r = df.select(lease_time_from_text("v").alias("t")).select(
            "t", wall_hour("t").alias("h")).first()
        assert (r.t, r.h) == (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
