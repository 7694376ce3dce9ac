"""Tables and datasets that later calls continue, on made-up items."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from autolot.operators import history
from autolot.plans.dataset import dataset_log, refresh_dataset
from autolot.plans.items import item_outcomes, kept_listings, kept_rows
from autolot.schema import CRAWL_RUNS_SCHEMA
from autolot.sources.run_tables import apply_runs
from test_items import ROWS, T0, frame, item

RUNS = [f"202401{day:02}_000000" for day in range(1, 7)]


def sightings(seed=3):
    """Three listings seen in some of six runs, with values that change and return."""
    rng = random.Random(seed)
    return [item(10 * n + int(lid), run=run, lid=lid, price_tnd=rng.choice([None, 10.0, 20.0]),
                 color=rng.choice([None, "red"]), image_urls=rng.choice([[], ["a", "b"], ["b", "a"]]))
            for n, run in enumerate(RUNS) for lid in "123" if rng.random() < 0.8]


def plain_versions(rows):
    """(listing, version, from, to, runs seen, changed fields), row by row."""
    found, last = [], {}
    for row in sorted(rows, key=lambda r: r["run_id"]):
        before = last.get(row["listing_id"])
        names = ["color", "price_tnd", "image_urls"]
        changed = [n for n in names if before and before[0][n] != row[n]]
        if before and not changed:
            before[1][4] += 1
        else:
            entry = [row["listing_id"], before[1][1] + 1 if before else 1, row["run_id"], None, 1, changed]
            if before:
                before[1][3] = row["run_id"]
            found.append(entry)
            last[row["listing_id"]] = (row, entry)
        last[row["listing_id"]] = (row, last[row["listing_id"]][1])
    return sorted(map(tuple, found), key=repr)


def versions(table):
    rows = table.select("listing_id", "version", "valid_from_run", "valid_to_run", "runs_seen", "changed").collect()
    return sorted(map(tuple, rows), key=repr)


def test_versions_are_the_same_run_by_run_at_once_and_again(spark, scratch):
    rows = sightings()
    kept = kept_rows(frame(spark, rows))
    expected = plain_versions(rows)
    at_once = apply_runs(kept, f"{scratch}/once", history.merge_versions, in_order=True)
    assert versions(at_once) == expected
    for last in (RUNS[1], RUNS[2], RUNS[5], RUNS[5]):
        table = apply_runs(kept.filter(F.col("run_id") <= last), f"{scratch}/steps", history.merge_versions, in_order=True)
    assert versions(table) == expected
    assert len([n for n in os.listdir(f"{scratch}/steps/rows") if n.startswith("batch=")]) == 3
    older = kept.filter(F.col("run_id") == RUNS[5]).withColumn("run_id", F.lit("20230101_000000"))
    with pytest.raises(ValueError, match="20230101"):
        apply_runs(older, f"{scratch}/steps", history.merge_versions, in_order=True)


def test_versions_sort_the_wide_rows_once(spark):
    kept = kept_rows(frame(spark, sightings()))
    merged = history.merge_versions(None, spark.createDataFrame(kept.collect(), kept.schema))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "SortAggregate" not in plan


def test_current_state_in_any_order_of_runs(spark, scratch):
    kept = kept_rows(frame(spark, sightings(4)))
    at_once = sorted(map(tuple, history.current_listings(kept).collect()))
    for run in (RUNS[3], RUNS[0], RUNS[5], RUNS[1], RUNS[0], RUNS[4], RUNS[2]):
        table = apply_runs(kept.filter(F.col("run_id") == run), f"{scratch}/current", history.merge_current)
    assert sorted(map(tuple, table.select(history.CURRENT_COLUMNS).collect())) == at_once
    latest = {r["listing_id"]: r for r in kept.orderBy("run_id").collect()}
    assert {(r["listing_id"], r["last_run_id"], r["price_tnd"]) for r in table.collect()} == {
        (i, r["run_id"], r["price_tnd"]) for i, r in latest.items()}


def test_kept_rows_equal_those_of_the_full_job(spark):
    items = frame(spark, ROWS)
    full = kept_listings(item_outcomes(items))
    assert kept_rows(items).columns == full.columns
    assert sorted(map(repr, kept_rows(items).collect())) == sorted(map(repr, full.collect()))
    assert kept_rows(items, columns=["make", "source"]).columns == ["run_id", "listing_id", "source", "make"]


def exported(root):
    """Lines of the export by run, and the files that hold them."""
    lines, files = {}, {}
    for folder, _, names in os.walk(f"{root}/export"):
        for name in (n for n in names if n.startswith("part-")):
            run = folder.rsplit("run_id=", 1)[1]
            files.setdefault(run, set()).add(name)
            with open(f"{folder}/{name}", encoding="utf-8") as file:
                lines.setdefault(run, []).extend(sorted(json.loads(x)["listing_id"] for x in file))
    return lines, files


def test_refresh_writes_changed_runs_only(spark, scratch):
    runs = spark.createDataFrame([(r, "Voitures_tn", "s", "https://x.example/", T0, None) for r in RUNS[:4]], CRAWL_RUNS_SCHEMA)
    early = [item(1, RUNS[0], "a"), item(2, RUNS[0], "a"), item(4, RUNS[1], "b"), item(4, RUNS[1], "b")]
    late = [item(3, RUNS[1], "b"), item(5, RUNS[1], "c"), item(6, RUNS[2], "d"), item(7, RUNS[2], None)]
    root = f"{scratch}/dataset"
    first = refresh_dataset(frame(spark, early), runs, root)
    assert {(r["run_id"], r["action"], r["items"]) for r in first.collect()} == {
        (RUNS[0], "added", 2), (RUNS[1], "added", 1), (RUNS[2], "added", 0), (RUNS[3], "added", 0)}
    _, before = exported(root)
    second = refresh_dataset(frame(spark, early + late), runs, root)
    assert {(r["run_id"], r["action"], r["items"]) for r in second.collect()} == {
        (RUNS[1], "redone", 3), (RUNS[2], "added", 2)}
    lines, after = exported(root)
    assert lines == {RUNS[0]: ["a"], RUNS[1]: ["b", "c"], RUNS[2]: ["d"]}
    assert after[RUNS[0]] == before[RUNS[0]] and after[RUNS[1]] != before[RUNS[1]]
    assert refresh_dataset(frame(spark, early + late), runs, root).count() == 0
    assert exported(root) == (lines, after)

    once = f"{scratch}/once"
    refresh_dataset(frame(spark, early + late), runs, once)
    for part in ("rejects", "metrics"):
        read = spark.read.parquet if part == "rejects" else spark.read.json
        assert sorted(map(repr, read(f"{root}/{part}").collect())) == sorted(map(repr, read(f"{once}/{part}").collect()))
    assert sorted(map(tuple, dataset_log(spark, root).select("run_id", "listings").collect())) == [
        (RUNS[0], 1), (RUNS[1], 2), (RUNS[2], 1), (RUNS[3], 0)]
