"""Jobs write what they return, replace outputs on rerun, and honour their switches."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from rewardlens.plans import audits, jobs, profiling, report
from rewardlens.plans.cleaning import load_silver
from rewardlens.sources.bronze import MissingColumnsError, TABLE_NAMES, load_bronze, read_bronze, require_raw_schema

AS_OF = "2024-07-01"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_audit_job_switches_off(spark, sf001):
    base = fresh()
    out = jobs.referral_audit_job(spark, sf001, f"{base}/silver", f"{base}/gold", f"{base}/profiling",
                                  save_silver=False, profile=False, as_of=AS_OF)
    assert rows(out) == rows(report.referral_report(spark, sf001, AS_OF))
    assert not os.path.exists(f"{base}/silver") and not os.path.exists(f"{base}/profiling")


def test_strict_id_fails_before_report(spark, sf001):
    base = fresh()
    raw = f"{base}/raw"
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "user_referral_statuses":
            # A made-up junk id to make the strict cast fail.
            df = df.withColumn("id", F.when(F.col("line_no") == F.lit(df.agg(F.max("line_no")).first()[0]),
                                            F.lit("3x")).otherwise(F.col("id")))
        df.write.parquet(f"{raw}/{name}.parquet")
    with pytest.raises(Exception, match="not an integer"):
        jobs.referral_audit_job(spark, raw, f"{base}/silver", f"{base}/gold", f"{base}/profiling", as_of=AS_OF)
    assert not os.path.exists(f"{base}/gold/{jobs.REPORT_NAME}")


def test_missing_column_stops_cleaning(spark, sf001):
    bronze = load_bronze(spark, sf001)
    bronze["user_logs"] = bronze["user_logs"].drop("is_deleted")
    with pytest.raises(MissingColumnsError, match="user_logs.is_deleted"):
        require_raw_schema(bronze)


def test_profile_slices_hold_their_table(spark, sf001):
    prof = fresh()
    combined = jobs.bronze_profile_job(spark, sf001, prof)
    assert rows(combined) == rows(profiling.profile_catalog(spark, sf001))
    slices = sorted(os.path.basename(p) for p in glob.glob(f"{prof}/{jobs.PROFILE_SLICES}/table_name=*"))
    assert slices == sorted(f"table_name={t}" for t in TABLE_NAMES)
    back = jobs.write_profile_slices(combined, prof)
    assert rows(back) == rows(combined)


def test_quarantine_written_to_its_own_table(spark, odd):
    base = fresh()
    counts = jobs.quarantine_job(spark, odd, f"{base}/quarantine")
    expected = audits.unparseable_value_quarantine(spark, odd)
    written = spark.read.parquet(f"{base}/quarantine")
    assert rows(written.select(*expected.columns)) == rows(expected)
    per_column = {(r[0], r[1]): r[2] for r in expected.groupBy("table_name", "column_name").count().collect()}
    got = {(r["table_name"], r["column_name"]): r["bad_values"] for r in counts.collect()}
    assert sum(got.values()) == expected.count() > 0
    assert {k: v for k, v in got.items() if v} == per_column
    again = jobs.quarantine_job(spark, odd, f"{base}/quarantine")
    assert rows(again) == rows(counts)
    assert spark.read.parquet(f"{base}/quarantine").count() == expected.count()


def test_csv_rows_keep_file_order(spark):
    # Made-up names in files of unequal size, the largest last; one value holds a line break.
    path = fresh() + "/names.csv"
    os.mkdir(path)
    sizes = {"a 1": 3, "b": 1, "c": 500}
    for name, n in sizes.items():
        with open(f"{path}/{name}.csv", "w") as f:
            f.write("id,note\n" + "".join(f'{name}-{k:04d},"two\nlines"\n' for k in range(n)))
    got = [tuple(r) for r in read_bronze(spark, path, "csv").orderBy("line_no").select("id", "note").collect()]
    assert got == [(f"{name}-{k:04d}", "two\nlines") for name, n in sizes.items() for k in range(n)]


def test_erasure_removes_personal_data_only(spark, sf001):
    base = fresh()
    erased = {r["referral_id"]: r for r in jobs.member_erasure_job(spark, sf001, f"{base}/silver", f"{base}/gold", AS_OF).collect()}
    whole = {r["referral_id"]: r for r in report.referral_report(spark, sf001, AS_OF).collect()}
    gone = {r[0] for r in load_silver(spark, sf001)["user_logs"].where("is_deleted").select("user_id").collect()} - {None}
    assert gone and erased.keys() == whole.keys()
    for key, row in whole.items():
        expected = row.asDict()
        if row["referrer_id"] in gone:
            expected |= {"referrer_name": None, "referrer_phone_number": None}
        if row["referee_id"] in gone:
            expected |= {"referee_name": None, "referee_phone": None}
        assert erased[key].asDict() == expected


def test_csv_blocks_keep_file_order(spark):
    # Made-up lines; the file is cut into blocks of 4 kB, which several tasks read.
    path = fresh() + "/lines.csv"
    with open(path, "w") as f:
        f.write("id\n" + "".join(f"{k:06d}\n" for k in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        table = read_bronze(spark, path, "csv", multi_line=False)
        assert table.rdd.getNumPartitions() > 1
        assert [r[0] for r in table.orderBy("line_no").select("id").collect()] == [f"{k:06d}" for k in range(5000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_report_files_hold_consecutive_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILE_ROWS", 2)
    report = spark.createDataFrame([(n, f"r{n}") for n in (105, 101, 104, 102, 103)], "referral_details_id long, referral_id string")
    jobs.write_report(report, str(tmp_path), report)
    files = sorted((tmp_path / jobs.REPORT_NAME).glob("part-*.csv"))
    assert [f.read_text().split()[1:] for f in files] == [["101,r101", "102,r102"], ["103,r103", "104,r104"], ["105,r105"]]


def test_further_report_columns_join_in_their_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FILE_ROWS", 2)
    ids = spark.createDataFrame([(n, f"r{n}") for n in (103, 101, 102)], "referral_details_id long, referral_id string")
    days = spark.createDataFrame([(101, 7), (103, None), (102, 9)], "referral_details_id long, num_reward_days long")
    back = jobs.write_report(ids, str(tmp_path), ids, [days], lambda rows: rows.select("referral_details_id", "referral_id", "num_reward_days"))
    files = sorted((tmp_path / jobs.REPORT_NAME).glob("part-*.csv"))
    assert [f.read_text().split()[1:] for f in files] == [["101,r101,7", "102,r102,9"], ["103,r103,"]]
    assert rows(back) == [(101, "r101", 7), (102, "r102", 9), (103, "r103", None)]
