"""Clean and quarantine tables hold every line once, and a rerun replaces the periods it covers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from closebook.plans import checks, pending
from closebook.sources import sinks
from closebook.sources.tables import read_table, table_path


def stored(spark, path):
    return spark.read.option("mergeSchema", "true").parquet(path)


def test_check_lines_are_sorted_out_and_replaced_by_month(spark, sf0001, scratch):
    given = read_table(spark, sf0001, "pel_checks")
    given.write.parquet(table_path(scratch, "pel_checks"))
    rows = checks.run_validate_check_rows(spark, scratch, f"{scratch}/out")
    clean, bad = (f"{scratch}/out/check_lines", f"{scratch}/out/check_lines_quarantine")
    n_bad = rows.where("problem IS NOT NULL").count()
    assert stored(spark, bad).count() == n_bad > 0
    assert stored(spark, clean).count() == given.count() - n_bad
    # A second load of one month in which every line is sound.
    month = stored(spark, bad).groupBy("check_month").count().first()[0]
    fixed = given.where(F.split("source_file", "/")[1] == str(month)).withColumn("check_date", F.lit("20160901"))
    fixed = fixed.na.fill({"lt": "1"}).na.fill(0, ["cash_boi_fee", "cash_proc_fee", "div_proc_fee"])
    os.makedirs(f"{scratch}/again")
    fixed.write.parquet(table_path(f"{scratch}/again", "pel_checks"))
    checks.run_validate_check_rows(spark, f"{scratch}/again", f"{scratch}/out")
    assert stored(spark, bad).where(F.col("check_month") == month).count() == 0 < stored(spark, bad).count()
    assert stored(spark, clean).where(F.col("check_month") == month).count() == fixed.count()


def test_pending_lines_keep_one_copy_in_the_clean_table(spark, sf0001, scratch):
    given = read_table(spark, sf0001, "pel_pending")
    rows = pending.run_validate_pending_rows(spark, sf0001, scratch)
    good = given.distinct().where(F.col("sub_dte").isNull() | F.try_to_date(F.col("sub_dte").cast("string"), "yyyyMMdd").isNotNull())
    assert stored(spark, f"{scratch}/pending_lines").count() == good.count()
    assert stored(spark, f"{scratch}/pending_lines_quarantine").count() == given.count() - good.count()
    assert rows.count() == given.count()


def test_bond_fee_report_writes_its_quarantine(spark, odd_dir, scratch):
    report = checks.run_bond_fee_detail(spark, odd_dir, out_dir=scratch)
    bad = sinks.read_report_csv(spark, scratch, "bond_fee_quarantine", "2016")
    lines = read_table(spark, odd_dir, "pel_checks").where("source_file LIKE '2016/%' AND ta_acct = 'CSOS' AND cash_boi_fee > 0")
    assert bad.count() == lines.count() - report.count() > 0
    assert bad.columns == ["source_file", "source_row", "check_date", "problem"]
