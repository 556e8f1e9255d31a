"""Month-end close from raw files, report files and history lookups."""

from __future__ import annotations

import csv
import glob
import os
from collections import Counter
from datetime import date

from closebook import schemas
from closebook.functions.ids import digit_id
from closebook.plans import pending_history
from closebook.sources import sinks
from closebook.sources.tables import read_table

# Made-up raw lines: a check, a PEL listing and a MOR listing, in the order of their headers.
CHECK = ["5001", "0042", "L1", "20160905", "Agent, \"the\"\nfirst", "CSOS", "1.50", "2.25", "0.00"]
PEL = ["5001", "77", "L1", "9", "Wells Fargo", "CSOS", "A", "20160905", "1000", "40", "10", "100.00", "1.00", "0.00"]
MOR = ["996005", "11", "78"]


def write_csv(path: str, headers, rows) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([list(headers), *rows])


def raw_files(folder: str, check_rows) -> str:
    write_csv(f"{folder}/checks/2016/201609/ck2016-09-10_0001.csv", schemas.CHECK_HEADERS, check_rows)
    for day in ("2016-08-31", "2016-09-30"):
        write_csv(f"{folder}/pel/{day}.csv", schemas.PEL_PENDING_HEADERS, [PEL] * (day == "2016-09-30"))
        write_csv(f"{folder}/mor/{day}.csv", schemas.MOR_PENDING_HEADERS, [MOR])
    return folder


def test_report_files_hold_one_header_each_and_no_old_rows(spark, scratch):
    rows = spark.createDataFrame([(i, "a, \"b\"\r\nc" if i % 2 else None) for i in range(10)], "n long, t string").repartition(3)
    path = sinks.write_report_csv(rows, scratch, "report", "201609")
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 3 and all(open(p, newline="").read().count("n,t") == 1 for p in parts)
    given = Counter((str(r.n), r.t) for r in rows.collect())
    assert Counter(map(tuple, sinks.read_report_csv(spark, scratch, "report", "201609").collect())) == given
    sinks.write_report_csv(rows.where("n = 3"), scratch, "report", "201609")
    assert [r.n for r in sinks.read_report_csv(spark, scratch, "report", "201609").collect()] == ["3"]
    sinks.write_report_csv(rows.where("n < 0"), scratch, "report", "201609")
    empty = sinks.read_report_csv(spark, scratch, "report", "201609", "n long, t string")
    assert empty.count() == 0 and [open(p).read() for p in glob.glob(f"{path}/part-*")] == ["n,t\n"]


def test_history_has_one_row_for_each_listed_item(spark, odd_dir):
    pending = read_table(spark, odd_dir, "pel_pending")
    history = pending_history.pending_history(pending).cache()
    for day in [r[0] for r in pending.select("snapshot_date").distinct().collect()]:
        listed = pending.where(pending.snapshot_date == day).where("lt IS NOT NULL").select(digit_id(pending.lt)).distinct()
        found = pending_history.as_of(history, day)
        assert Counter(r.lt for r in found.collect()) == Counter(r[0] for r in listed.collect()), day
    assert pending_history.as_of(history, date(2015, 1, 31)).count() == 0


def test_partitioned_writes_keep_all_rows_and_the_callers_setting(spark, scratch):
    name = sinks.SIDE_BY_SIDE[0]
    before = spark.conf.get(name)
    rows = spark.range(0, 60, 1, 2).selectExpr("id", "id % 6 AS part")
    for write in (sinks.write_partitioned_table, sinks.replace_table):
        write(rows, f"{scratch}/table", ["part"])
        assert Counter((r.id, r.part) for r in spark.read.parquet(f"{scratch}/table").collect()) == Counter((i, i % 6) for i in range(60))
    assert spark.conf.get(name) == before
