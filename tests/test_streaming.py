"""Streaming jobs: same result as batch, exactly once across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from conftest import items_df, rows

from basketflow.operators import pairs as P
from basketflow.plans.storage import AppendLog, SnapshotTable
from basketflow.streaming import jobs as S

# Made-up arrival batches: order 1's lines come in three batches, repeats included.
BATCHES = [
    [(1, 10), (2, 10), (2, 11)],
    [(1, 11), (3, 12), (3, 13), (2, 11)],
    [(1, 12), (3, 10), (4, 10), (4, 11), (4, 12)],
    [(1, 10), (5, 99)],
]


def _land(spark, folder, batches, start=0):
    for i, batch in enumerate(batches, start):
        t = dt.datetime(2026, 1, 1) + dt.timedelta(days=i)
        spark.createDataFrame(
            [(o, p, 1, 0, t) for o, p in batch],
            "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp",
        ).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def _want(spark):
    return rows(P.co_purchase_counts(items_df(spark, [r for b in BATCHES for r in b])), "x", "y", "n")


def test_stream_counts_equal_batch_counts_across_restart(spark, scratch):
    src = f"{scratch}/landing"
    _land(spark, src, BATCHES[:2])
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    q = S.start_pair_counts(spark, f"{src}/*", log, ck)
    q.awaitTermination()
    _land(spark, src, BATCHES[2:], start=2)
    q = S.start_pair_counts(spark, f"{src}/*", log, ck)
    q.awaitTermination()
    assert rows(S.current_pair_counts(spark, log), "x", "y", "n") == _want(spark)


def test_seen_products_are_kept_on_disk(spark, scratch):
    _land(spark, f"{scratch}/landing", BATCHES[:1])
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    S.start_pair_counts(spark, f"{scratch}/landing/*", f"{scratch}/log", f"{scratch}/ck").awaitTermination()
    with open(f"{scratch}/ck/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_replayed_batch_is_not_written_twice(spark, scratch):
    src = f"{scratch}/landing"
    _land(spark, src, BATCHES)
    log, ck = f"{scratch}/log", f"{scratch}/ck"
    S.start_pair_counts(spark, f"{src}/*", log, ck).awaitTermination()
    # Forget the last commit, as if the run stopped after the sink wrote it.
    commits = sorted((n for n in os.listdir(f"{ck}/commits") if n.isdigit()), key=int)
    os.remove(f"{ck}/commits/{commits[-1]}")
    if os.path.exists(f"{ck}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ck}/commits/.{commits[-1]}.crc")
    S.start_pair_counts(spark, f"{src}/*", log, ck).awaitTermination()
    assert rows(S.current_pair_counts(spark, log), "x", "y", "n") == _want(spark)


def test_top_pairs_stream(spark, scratch):
    src = f"{scratch}/landing"
    _land(spark, src, BATCHES)
    S.start_top_pairs(spark, f"{src}/*", f"{scratch}/log", f"{scratch}/top", f"{scratch}/ck", k=2).awaitTermination()
    top = rows(SnapshotTable(spark, f"{scratch}/top").read(), "rank", "x", "y", "n")
    counts = P.co_purchase_counts(items_df(spark, [r for b in BATCHES for r in b]))
    assert top == rows(P.top_pairs(counts, 2), "rank", "x", "y", "n")


def test_text_ingest_exactly_once(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    # Made-up export files with a header line and a carriage return.
    with open(f"{landing}/a.csv", "w", newline="") as f:
        f.write("order_id,product_id\n1,2\r\n1,3\n")
    good, bad, ck = f"{scratch}/good", f"{scratch}/bad", f"{scratch}/ck"
    S.start_text_ingest(spark, landing, good, bad, ck).awaitTermination()
    with open(f"{landing}/b ü%20+.csv", "w", newline="") as f:
        f.write("2,5\n\n2,6,x\n")
    S.start_text_ingest(spark, landing, good, bad, ck).awaitTermination()
    S.start_text_ingest(spark, landing, good, bad, ck).awaitTermination()
    got = rows(S.ingested_lines(spark, good), "file_name", "line_no", "order_id", "product_id")
    assert got == [("a.csv", 2, 1, 2), ("a.csv", 3, 1, 3), ("b ü%20+.csv", 1, 2, 5), ("b ü%20+.csv", 3, 2, 6)]


def test_waiting_text_files_are_taken_together(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for i in range(6):  # made-up exports of one line each
        with open(f"{landing}/{i}.csv", "w") as f:
            f.write(f"{i},7\n")
    good = f"{scratch}/good"
    S.start_text_ingest(spark, landing, good, f"{scratch}/bad", f"{scratch}/ck").awaitTermination()
    assert S.ingested_lines(spark, good).count() == 6
    assert len(AppendLog(spark, good).committed()) == 1


def test_log_reads_only_the_given_batches(spark, scratch):
    log = AppendLog(spark, f"{scratch}/log")
    for batch in range(3):
        log.append(batch, spark.createDataFrame([(batch, 7)], "order_id bigint, product_id bigint"))
    schema = "order_id bigint, product_id bigint"
    assert rows(log.read(schema, {0, 2})) == [(0, 7), (2, 7)]
    assert log.read(schema, set()).count() == 0 and log.read(schema).count() == 3


def test_windowed_counts_drop_lines_beyond_lateness(spark, scratch):
    day = dt.datetime(2026, 3, 2)
    schema = "order_id bigint, version int, status string, shopper_id bigint, store_id int, placed_at timestamp, updated_at timestamp"
    # Made-up headers: both orders placed on 2 March; order 2's version 2 moves it to 3 March.
    headers = spark.createDataFrame(
        [
            (1, 1, "placed", 1, 101, day + dt.timedelta(hours=9), day),
            (2, 1, "placed", 2, 101, day + dt.timedelta(hours=10), day),
            (2, 2, "amended", 2, 101, day + dt.timedelta(hours=30), day),
        ],
        schema,
    )
    line_schema = "order_id bigint, product_id bigint, add_to_cart_order int, reordered int, loaded_at timestamp"
    src = f"{scratch}/landing"
    # Made-up arrivals: order 1's third product loads 80 hours after midnight,
    # past the day's end plus 48 hours, so it must not count.
    batches = [
        [(1, 10, 1, 0, day + dt.timedelta(hours=10)), (1, 11, 2, 0, day + dt.timedelta(hours=11)),
         (2, 10, 1, 0, day + dt.timedelta(hours=31)), (2, 11, 2, 0, day + dt.timedelta(hours=31))],
        [(2, 12, 3, 0, day + dt.timedelta(hours=70)), (1, 12, 3, 0, day + dt.timedelta(hours=80))],
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, line_schema).coalesce(1).write.parquet(f"{src}/b{i}")
    S.start_windowed_pair_counts(
        spark, f"{src}/*", headers, f"{scratch}/d", f"{scratch}/o", f"{scratch}/ck"
    ).awaitTermination()
    S.close_windows(spark, f"{scratch}/d", f"{scratch}/o", flush=True)
    got = rows(S.emitted_window_counts(spark, f"{scratch}/o"), "window_start", "x", "y", "n")
    assert got == [
        (dt.datetime(2026, 3, 2), 10, 11, 1),
        (dt.datetime(2026, 3, 3), 10, 11, 1),
        (dt.datetime(2026, 3, 3), 10, 12, 1),
        (dt.datetime(2026, 3, 3), 11, 12, 1),
    ]
