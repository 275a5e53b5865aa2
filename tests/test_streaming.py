"""Streams fed in pieces, stopped and restarted, and replayed, end equal to
the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
from helpers import data_root

from rarewatch.operators import cleaning
from rarewatch.plans import ingest
from rarewatch.sources import tables
from rarewatch.streaming import feeds


def _chunks(src: str, name: str, parts: int) -> str:
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    # Reverse order: newer versions arrive before older ones.
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"{name}-{i:03d}.parquet"))
    return out


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_transaction_stream_survives_restart_and_replay(spark):
    src = os.path.join(data_root(), "odd")
    feed = _chunks(src, "card_txns", 6)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state, ck = f"{work}/state", f"{work}/ck"
    # First run takes a few files, then the job stops; a second run resumes.
    feeds.transactions_stream(spark, f"{feed}/card_txns-00[0-2].parquet", state, ck, max_files=1)
    feeds.transactions_stream(spark, f"{feed}/card_txns-*.parquet", state, ck, max_files=1)
    streamed = feeds.clean_state(spark, state)
    batch = cleaning.ingest_transactions(tables.read_card_txns(spark, src))
    assert _rows(streamed.select(*batch.columns)) == _rows(batch)
    # Replaying a committed batch changes nothing.
    before = _rows(feeds.clean_state(spark, state))
    raw = spark.read.schema(tables.read_card_txns(spark, src).schema).parquet(f"{feed}/card_txns-000.parquet")
    ingest.merge_transactions(spark, state, raw, version=1)
    assert _rows(feeds.clean_state(spark, state)) == before


def test_score_stream_holds_scores_until_transactions_arrive(spark):
    src = os.path.join(data_root(), "sf0.001")
    scores = _chunks(src, "alert_scores", 3)
    txns = _chunks(src, "card_txns", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds.scores_stream(spark, f"{scores}/alert_scores-*.parquet", f"{work}/s", f"{work}/sck", max_files=1)
    feeds.transactions_stream(spark, f"{txns}/card_txns-*.parquet", f"{work}/t", f"{work}/tck", max_files=1)
    streamed = feeds.scored_state(spark, f"{work}/t", f"{work}/s")
    batch = cleaning.ingest_scores(tables.read_alert_scores(spark, src), cleaning.ingest_transactions(tables.read_card_txns(spark, src)))
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_alerts_withdraw_and_ignore_late_or_invalid_rows(spark):
    import datetime as dt

    from rarewatch.sources.schemas import ALERT_SCORES

    def ts(h):
        return dt.datetime(2026, 3, 2, h, 0, 0)

    # Made-up score rows: a rescore that withdraws an alert, a NaN rescore that
    # is ignored, and an older score arriving after a newer one.
    first = [(1, 10, "m", "1", ts(1), 0.9), (2, 20, "m", "1", ts(1), 0.8), (3, 30, "m", "1", ts(5), 0.7)]
    second = [(4, 10, "m", "1-r", ts(2), 0.2), (5, 20, "m", "1-r", ts(2), float("nan")), (6, 30, "m", "1", ts(3), 0.1)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feeds.merge_current_scores(spark, root, spark.createDataFrame(first, ALERT_SCORES), 1, valid_only=True)
    feeds.merge_current_scores(spark, root, spark.createDataFrame(second, ALERT_SCORES), 2, valid_only=True)
    # Replaying batch 2 changes nothing.
    feeds.merge_current_scores(spark, root, spark.createDataFrame(second, ALERT_SCORES), 2, valid_only=True)
    alerts = {r["txn_id"]: r["score_id"] for r in feeds.open_alerts(spark, root, 0.5).collect()}
    assert alerts == {20: 2, 30: 3}
