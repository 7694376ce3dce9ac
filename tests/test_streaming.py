"""Streaming ingest against the batch job, across micro-batches and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from autolot.plans.items import item_outcomes, kept_listings, run_counts
from autolot.schema import PAGE_ARCHIVE_SCHEMA
from autolot.sources.tables import read_table_stream
from autolot.streaming import ingest
from autolot.streaming.seen import SeenLog, chunks_before
from test_items import ROWS, frame


def test_stream_equals_batch_across_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    out = os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    df = frame(spark, ROWS)
    # Arrivals in seq order, split into files; a stored copy straddles two files.
    parts = [(1, 2), (2, 5), (6, 8), (9, 11)]
    for i, (lo, hi) in enumerate(parts):
        df.filter(F.col("seq").between(lo, hi)).coalesce(1).write.parquet(
            os.path.join(scratch, f"stage{i}"))
    os.makedirs(src)

    def publish(i):
        stage = os.path.join(scratch, f"stage{i}")
        name = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        os.link(os.path.join(stage, name), os.path.join(src, f"listing_items-{i:03d}.parquet"))

    publish(0)
    publish(1)
    ingest.run_item_ingest(spark, ingest.item_stream(spark, src, 1), out, ckpt)
    publish(2)
    publish(3)
    # Restart from the checkpoint with the remaining files.
    ingest.run_item_ingest(spark, ingest.item_stream(spark, src, 1), out, ckpt)

    batch_kept = sorted(r.seq for r in kept_listings(item_outcomes(df)).collect())
    stream_kept = sorted(r.seq for r in ingest.read_kept(spark, out).collect())
    assert stream_kept == batch_kept
    want = {(r.source, r.run_id): (r.items_validated, r.items_invalid, r.items_duplicate, r.items_scraped)
            for r in run_counts(item_outcomes(df)).collect()}
    got = {(r.source, r.run_id): (r.validated, r.invalid, r.duplicate, r.written)
           for r in ingest.running_totals(spark, out).collect()}
    assert got == want


def test_lower_seq_in_a_later_batch_counts_once(spark, scratch):
    """Items out of order, one key seen before and one new, in a table stored as a folder."""
    out, ckpt, table = (os.path.join(scratch, n) for n in ("out", "ckpt", "listing_items.parquet"))
    good = frame(spark, ROWS).filter("seq = 1").first().asDict()

    def arrive(*seqs_and_ids):
        rows = [{**good, "seq": seq, "listing_id": listing_id} for seq, listing_id in seqs_and_ids]
        (spark.createDataFrame(rows, frame(spark, ROWS).schema).coalesce(1).write.mode("append").parquet(table))
        ingest.run_item_ingest(spark, ingest.item_stream(spark, scratch), out, ckpt)

    arrive((5, "a"))
    arrive((3, "a"), (6, "a"), (2, "b"), (5, "a"))
    assert sorted((r.seq, r.listing_id) for r in ingest.read_kept(spark, out).collect()) == [(2, "b"), (5, "a")]
    total = ingest.running_totals(spark, out).first()
    assert (total.validated, total.invalid, total.duplicate, total.written) == (4, 0, 2, 2)


def test_stream_leaves_tables_of_like_names_alone(spark, scratch):
    rows = spark.createDataFrame([("h", 1.0)], "domain string, delay_s double")
    for name in ("host_delays.parquet", "host_delays-2.parquet", "host_delays_old.parquet"):
        rows.withColumn("domain", F.lit(name)).write.parquet(f"{scratch}/{name}")
    query = (read_table_stream(spark, scratch, "host_delays").writeStream.format("memory").queryName("like_names")
             .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert {r["domain"] for r in spark.table("like_names").collect()} == {"host_delays.parquet", "host_delays-2.parquet"}


def test_a_batch_reads_few_chunks_that_hold_all_before():
    for batch_id in (0, 1, 15, 16, 17, 255, 256, 300, 5000):
        held = [n for level, number in chunks_before(batch_id) for n in range(number * 16 ** level, (number + 1) * 16 ** level)]
        assert sorted(held) == list(range(batch_id))
        assert len(chunks_before(batch_id)) <= 15 * 4


def test_seen_rows_outlive_merges(spark, scratch):
    log = SeenLog(spark, f"{scratch}/seen", "seq long, run_id string")
    for batch_id in range(18):
        assert {r["seq"] for r in log.before(batch_id, ["a"]).collect()} == {n for n in range(batch_id) if n % 3}
        log.add(batch_id, spark.createDataFrame([(batch_id, "a" if batch_id % 3 else "b")], "seq long, run_id string"))
    assert os.listdir(f"{scratch}/seen/level=1") == ["chunk=0"]


def test_responses_count_once_in_any_order(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)

    def fetch(seq, run, status):
        return (seq, "s", run, f"https://Host.example:8/{seq}", t0, status, None, 0, False, None)

    arrivals = [[fetch(5, "r1", 200), fetch(5, "r1", 200), fetch(6, "r1", None)], [fetch(1, "r1", 200), fetch(5, "r1", 200)],
                [fetch(9, "r2", 404), fetch(1, "r1", 200)]]
    for rows in arrivals:
        spark.createDataFrame(rows, PAGE_ARCHIVE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/page_archive.parquet")
        ingest.run_response_counts(spark, read_table_stream(spark, scratch, "page_archive"), f"{scratch}/out", f"{scratch}/state")
    assert {(r["status"], r["n"]) for r in ingest.latest_counts(spark, f"{scratch}/out").collect()} == {(200, 2), (404, 1)}
