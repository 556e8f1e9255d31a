"""A batch of a stream touches what its own lines name, however much has arrived before."""

from __future__ import annotations

import csv
import os

from closebook import schemas
from closebook.streaming import dedup


def land(root: str, number: int, days) -> None:
    # Made-up check lines: one per day, all of one agent.
    path = f"{root}/2016/201609/ck2016-09-30_{number:04d}.csv"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        rows = [["1", str(day), "L1", day, "Agent", "CSOS", "1.00", "2.00", "0.00"] for day in days]
        csv.writer(file).writerows([list(schemas.CHECK_HEADERS), *rows])
    os.utime(path, (1_475_000_000 + number, 1_475_000_000 + number))


def test_repeated_lines_are_looked_up_in_the_state(spark, scratch):
    batches = [["20160901", "20160902"], ["20160902", "20160902", "20160903"], ["20160904"]]
    for number, days in enumerate(batches):
        land(f"{scratch}/in", number, days)
        dedup.start_check_dedup(spark, f"{scratch}/in", f"{scratch}/contents", f"{scratch}/clean", f"{scratch}/ckpt").awaitTermination()
    log = spark.read.parquet(f"{scratch}/contents")
    assert [log.where(f"batch_id = {b}").count() for b in range(3)] == [2, 2, 1]
    clean = {(r.source_file[-8:-4], r.source_row, str(r.check_date)) for r in spark.read.parquet(f"{scratch}/clean").collect()}
    assert clean == {("0000", 0, "20160901"), ("0000", 1, "20160902"), ("0001", 2, "20160903"), ("0002", 0, "20160904")}
    assert {r.check_date: r.copies for r in dedup.deduplicated_lines(spark, f"{scratch}/contents").collect()} == {
        "20160901": 1, "20160902": 3, "20160903": 1, "20160904": 1
    }


def test_many_small_files_pass_in_one_batch(spark, scratch):
    for number in range(6):
        land(f"{scratch}/in", number, ["20160901"])
    size = os.path.getsize(f"{scratch}/in/2016/201609/ck2016-09-30_0000.csv")
    for name, limit, batches in (("one", 100 * size, 1), ("three", 2 * size, 3)):
        run = f"{scratch}/{name}"
        dedup.start_check_dedup(spark, f"{scratch}/in", f"{run}/contents", f"{run}/clean", f"{run}/ckpt", max_bytes_per_trigger=limit).awaitTermination()
        assert len([f for f in os.listdir(f"{run}/contents") if f.startswith("batch_id=")]) == batches
        assert [r.copies for r in dedup.deduplicated_lines(spark, f"{run}/contents").collect()] == [6]
