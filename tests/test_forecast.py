"""The backtest looks at no later row, and probable duplicates are found without flagging ordinary rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from closebook import schemas
from closebook.plans import duplicates, forecast
from closebook.sources.tables import read_table

LEDGERS = ("pel_submittals", "mor_submittals", "lcs_submittals_all")


def test_backtest_uses_earlier_months_only(spark, sf001):
    ledgers = [read_table(spark, sf001, t) for t in LEDGERS]
    rows = {(r.month, r.stream, r.line_of_bus): r for r in forecast.forecast_backtest(*ledgers).collect()}
    cut = [t.where("submittal_dte < '2016-09-01'") for t in ledgers]
    early = {(r.month, r.stream, r.line_of_bus): r for r in forecast.forecast_backtest(*cut).collect()}
    assert rows and {k for k in rows if k[0] <= "201609"} == {k for k in early if k[0] <= "201609"}
    for key, row in early.items():
        if key[0] <= "201609":
            assert row.forecast == pytest.approx(rows[key].forecast) and row.naive == rows[key].naive
    error = sum(abs(r.forecast - float(r.actual)) for r in rows.values())
    assert error <= 1.5 * sum(abs(float(r.naive - r.actual)) for r in rows.values())


def test_probable_duplicates(spark):
    money = Decimal("123.45")
    # Made-up submittals: one entered again under another spelling, one in a second ledger, and ordinary neighbours.
    pel = [
        ("0042", "L1", money, date(2016, 6, 1), 1, "Agent"), ("42", "L1", money, date(2016, 6, 20), 1, "AGENT"),
        ("43", "L2", money, date(2016, 6, 1), 1, "Agent"), ("44", "L2", money, date(2016, 6, 2), 1, "Agent"),
        ("45", "L3", money, date(2016, 1, 1), 1, "Agent"), ("45", "L3", money, date(2016, 6, 1), 1, "Agent"),
        ("46", "L4", money, date(2016, 6, 1), 1, "Agent"), ("46", "L4", money, date(2016, 6, 1), 1, "Agent"), (None, None, None, None, None, None),
    ]
    lcs = [("l1 ", "Securities", "DRO", "LCS Submittal", Decimal("9"), date(2016, 6, 1)), ("l2", "Securities", "DRO", "LCS Submittal", money, date(2016, 6, 5))]
    marked = spark.createDataFrame([(None, "PEL", None, "042", money, None)], schemas.DUPLICATE_SUBMITTALS)
    found = duplicates.probable_duplicates(
        spark.createDataFrame(pel, schemas.SUBMITTALS), spark.createDataFrame([], schemas.SUBMITTALS), spark.createDataFrame(lcs, schemas.LCS_SUBMITTALS), marked
    )
    assert {(r.ledger, r.lt, r.case_number, r.reason, r.first_ledger, str(r.first_dte), r.marked) for r in found.collect()} == {
        ("PEL", "42", "L1", "item", "PEL", "2016-06-01", True),
        ("LCS", None, "l2", "case", "PEL", "2016-06-02", False),
    }


def test_every_copy_gets_its_own_number(spark):
    from closebook.operators.numbering import copy_rank

    rows = spark.range(5000).select((F.col("id") % 3).alias("k"), F.when(F.col("id") % 2 == 0, "x").alias("t")).repartition(7)
    ranked = copy_rank(rows, ["k", "t"]).groupBy("k", "t").agg(F.count("*").alias("n"), F.countDistinct("copy_rank").alias("d"), F.max("copy_rank").alias("m"))
    assert [(r.n, r.d, r.m) for r in ranked.collect()] == [(r.n, r.n, r.n) for r in ranked.collect()] and ranked.count() == 6
