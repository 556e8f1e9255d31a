"""Jobs whose result has no single SQL statement: checked by brute force, tolerance or rerun behaviour."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from closebook.plans import checks, clusters, pending_state
from closebook.sources import  lake
from closebook.sources.tables import read_table


def _norm(lt):
    if lt is not None and lt.isdigit():
        return lt.lstrip("0") or "0"
    return lt


def test_case_link_clusters_match_union_find(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in clusters.LINK_TABLES]
    got = {(r.kind, r.id): (r.cluster, r.size, r.items, r.cases) for r in clusters.case_link_clusters(*tables).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    con = duckdb.connect()
    for t in clusters.LINK_TABLES:
        for lt, case in con.execute(f"SELECT lt, case_number FROM '{sf001}/{t}.parquet'").fetchall():
            if lt is not None and case is not None:
                a, b = find(("lt", _norm(lt))), find(("case", case))
                if a != b:
                    parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        least = min(n[1] for n in nodes if n[0] == "case")
        items = sum(1 for n in nodes if n[0] == "lt")
        for n in nodes:
            expected[n] = (least, len(nodes), items, len(nodes) - items)
    assert got == expected


def test_approx_distinct_items_within_five_percent(spark, sf001):
    est = {(r.check_month, r.ta_acct): (r.lines, r.items_est) for r in checks.run_approx_distinct_items(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT split_part(source_file, '/', 2), ta_acct, count(*),
               count(DISTINCT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END)
        FROM '{sf001}/pel_checks.parquet' WHERE lt IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(est)
    for month, acct, lines, items in exact:
        got_lines, got_items = est[(month, acct)]
        assert got_lines == lines
        assert abs(got_items - items) <= 0.05 * items


def test_approx_fee_quantiles_rank_error(spark, sf001):
    con = duckdb.connect()
    amounts = defaultdict(list)
    for acct, amt in con.execute(
        f"SELECT ta_acct, cash_boi_fee + cash_proc_fee + div_proc_fee FROM '{sf001}/pel_checks.parquet'"
    ).fetchall():
        if amt is not None:
            amounts[acct].append(amt)
    for r in checks.run_approx_fee_quantiles(spark, sf001).collect():
        values = sorted(amounts[r.ta_acct])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.ta_acct, q, got)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_jobs_cover_every_heavy_job(spark, sf001):
    con = duckdb.connect()
    counts = dict(con.execute(f"SELECT job, count(*) FROM '{sf001}/pel_checks.parquet' WHERE job IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.job: r.lines_est for r in checks.run_approx_heavy_jobs(spark, sf001).collect()}
    for job, n in counts.items():
        if n >= 0.01 * total:
            assert job in got
        if n < 0.005 * total:
            assert job not in got
    for job, est in got.items():
        assert abs(est - counts[job]) <= 0.001 * total


def test_pending_state_reapply_is_noop_and_restart_continues(spark, sf0001, scratch):
    pending = read_table(spark, sf0001, "pel_pending")
    table = pending_state.PendingStateTable(spark, os.path.join(scratch, "state"))
    first_half = pending.where(F.col("snapshot_date") <= "2016-06-30")
    pending_state.apply_snapshots(table, first_half)
    assert str(table.last_applied()) == "2016-06-30"
    assert not table.apply(pending.where(F.col("snapshot_date") == "2016-03-31"), "2016-03-31")
    final = pending_state.apply_snapshots(table, pending)
    expected = pending_state.pending_state(pending)
    assert Counter(map(tuple, final.collect())) == Counter(map(tuple, expected.select(*final.columns).collect()))


def test_sync_ledger_period_rerun_replaces_only_that_period(spark, sf0001, scratch):
    lake_dir = os.path.join(scratch, "lake")
    june = lake.run_sync_ledger_period(spark, sf0001, "2016-06-01", "2016-06-30", lake_dir)
    n_june = june.count()
    lake.run_sync_ledger_period(spark, sf0001, "2016-07-01", "2016-07-31", lake_dir)
    lake.run_sync_ledger_period(spark, sf0001, "2016-06-01", "2016-06-30", lake_dir)
    table = spark.read.parquet(lake_dir)
    assert table.where("submittal_dte BETWEEN '2016-06-01' AND '2016-06-30'").count() == n_june
    assert table.where("submittal_dte BETWEEN '2016-07-01' AND '2016-07-31'").count() > 0
    july = "submittal_dte BETWEEN '2016-07-01' AND '2016-07-31'"
    before = spark.read.parquet(lake_dir).where(july).count()
    lake.run_sync_ledger_period(spark, sf0001, "2016-07-10", "2016-07-20", lake_dir)
    assert spark.read.parquet(lake_dir).where(july).count() == before


def test_revenue_forecast_one_row_per_series(spark, sf001):
    from closebook.plans import forecast

    rows = forecast.run_revenue_forecast(spark, sf001).collect()
    keys = [(r.stream, r.line_of_bus) for r in rows]
    assert len(keys) == len(set(keys)) > 0
    assert {r.forecast_month for r in rows} == {"201701"}
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)


def test_fee_anomalies_flag_a_planted_outlier(spark):
    from decimal import Decimal as D

    from closebook import schemas
    from closebook.plans import forecast

    # Made-up pending lines: twenty alike, one booking ten times its revalued fee.
    rows = [
        (__import__("datetime").date(2016, 9, 30), 7000, f"{i}", "L1", "1", "Agent", "ACCT", "B", 20160901,
         D("100"), D("10"), D("10"), D("100.00") if i else D("1000.00"), D("0"), D("0"))
        for i in range(21)
    ]
    pending = spark.createDataFrame(rows, schemas.PEL_PENDING)
    flagged = forecast.fee_anomalies(pending).collect()
    assert [(r.lt, r.reason) for r in flagged] == [("0", "ratio_outlier")]


def test_payment_propensity_held_out_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from closebook.plans import propensity

    scores = propensity.run_payment_propensity(spark, sf001)
    rows = scores.collect()
    assert len({(r.snapshot_date, r.lt) for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    labels = propensity.labelled(propensity.examples(read_table(spark, sf001, "pel_pending")), read_table(spark, sf001, "pel_checks"))
    joined = scores.join(labels.select("snapshot_date", "lt", "label"), ["snapshot_date", "lt"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_components_of_a_long_chain(spark):
    """The least node sits at the far end of a chain in random order, the slowest case for passing labels on."""
    import random

    from closebook.operators.graph import components

    order = list(range(1, 500))
    random.Random(7).shuffle(order)
    order.append(0)
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)) + [(900, 901), (950, 950)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(order, 0), 900: 900, 901: 900, 950: 950}


def test_unreadable_state_fails_and_half_versions_are_ignored(spark, sf0001, scratch):
    path = os.path.join(scratch, "state")
    table = pending_state.PendingStateTable(spark, path)
    pending = read_table(spark, sf0001, "pel_pending")
    first = pending.where("snapshot_date = date'2016-01-31'")
    table.apply(first, "2016-01-31")
    os.makedirs(os.path.join(path, "as_of=2016-02-29"))
    assert str(table.last_applied()) == "2016-01-31"
    for name in os.listdir(os.path.join(path, "as_of=2016-01-31")):
        if name.startswith("part-"):
            with open(os.path.join(path, "as_of=2016-01-31", name), "wb") as file:
                file.write(b"not a table")
    with pytest.raises(Exception):
        table.apply(pending.where("snapshot_date = date'2016-02-29'"), "2016-02-29")
    assert str(table.last_applied()) == "2016-01-31"


def test_emptied_ledger_leaves_no_old_rows(spark, sf0001, scratch):
    lake_dir = os.path.join(scratch, "lake")
    lake.run_sync_ledger_period(spark, sf0001, "2016-06-01", "2016-06-30", lake_dir)
    lake.run_sync_ledger_period(spark, sf0001, "2016-07-01", "2016-07-31", lake_dir)
    july = lake.read_lake_period(spark, lake_dir, "2016-07-01", "2016-07-31").count()
    ledgers = [read_table(spark, sf0001, t) for t in ("pel_submittals", "mor_submittals", "lcs_submittals_all")]
    ledgers[1] = ledgers[1].limit(0)
    rows = lake.ledger_period(spark, *ledgers, "2016-06-01", "2016-06-30")
    lake.sync_ledger_period(spark, rows, lake_dir, "2016-06-01", "2016-06-30")
    june = lake.read_lake_period(spark, lake_dir, "2016-06-01", "2016-06-30")
    assert june.where("ledger = 'mor'").count() == 0 and june.count() == rows.count() > 0
    assert lake.read_lake_period(spark, lake_dir, "2016-07-01", "2016-07-31").count() == july


def test_anomaly_screen_sees_lines_booked_without_a_fee(spark, sf0001):
    from closebook.plans.forecast import fee_anomalies

    pending = read_table(spark, sf0001, "pel_pending").where("proc_fee > 0 and shares > 0 and strike > 0 and proc_fee_pct = 10")
    one = pending.orderBy("snapshot_date", "lt").limit(1).withColumn("lt", F.lit("planted")).withColumn("proc_fee", F.lit(0).cast("decimal(18,2)"))
    flagged = fee_anomalies(pending.unionByName(one.withColumn("shares", F.lit(5000).cast("decimal(14,4)"))))
    assert flagged.where("lt = 'planted'").count() == 1
