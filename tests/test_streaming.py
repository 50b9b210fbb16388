"""Streaming jobs give the batch answer, also when stopped and restarted between files."""

from __future__ import annotations

import datetime
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from nearfolk.operators import prepare
from nearfolk.plans import jobs
from nearfolk.sources import uploads
from nearfolk.streaming import jobs as sjobs
from nearfolk.streaming.snapshots import SnapshotStore
from nearfolk.streaming.watermark import late_rows
from tests.compare import normalise
from tests.fixtures import LINES, RATINGS, movies_df
from tests.test_uploads import RATING_FILE


def _ratings(n=1500, seed=5):
    rnd = random.Random(seed)
    base = datetime.datetime(2021, 1, 1)
    rows = []
    for k in range(n):
        got = base + datetime.timedelta(minutes=7 * k)
        lag = datetime.timedelta(days=rnd.choice([0, 0, 0, 0, 2, 30]), seconds=rnd.randrange(60))
        rating = rnd.choice([1.0, 2.5, 3.0, 4.0, 5.0, None, float("nan"), 0.0, 10.0])
        item = rnd.choice([None] + list(range(25)))
        rated = None if k % 97 == 0 else got - lag
        rows.append((rnd.randrange(30), item, rating, rated, got))
    return rows


def _write_parts(spark, folder, name, rows, schema, parts):
    step = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * step : (p + 1) * step]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="nearfolk-stream-")


def _two_phase(spark, folder, job, rows, schema, name="ratings"):
    """Run ``job`` over the first half of the files, then again after the rest arrive."""
    half = len(rows) // 2
    _write_parts(spark, folder, name, rows[:half], schema, 2)
    job(spark, folder, max_files_per_trigger=1).count()
    _write_parts(spark, folder, name, rows[half:], schema, 2)
    return job(spark, folder, max_files_per_trigger=1)


def test_item_support_counts(spark, folder):
    rows = _ratings()
    got = _two_phase(spark, folder, sjobs.stream_item_support_counts, rows, RATINGS)
    want = prepare.item_rating_counts(spark.read.parquet(f"{folder}/ratings.parquet"))
    want = want.selectExpr("item_id", "n", "n > 10 AS popular")
    assert normalise(got.collect()) == normalise(want.collect())


def test_daily_counts(spark, folder):
    rows = _ratings()
    got = _two_phase(spark, folder, sjobs.daily_rating_counts_stream, rows, RATINGS)
    want = {}
    for u, _, _, rated, _ in rows:
        if rated is not None:
            d = want.setdefault(rated.date(), [0, set()])
            d[0] += 1
            d[1].add(u)
    assert {r.day: (r.n_rows, r.n_users) for r in got.collect()} == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_incremental_cells(spark, folder):
    rows = _ratings()
    got = _two_phase(spark, folder, sjobs.merge_rating_cells_incremental, rows, RATINGS)
    want = prepare.rating_cells(spark.read.parquet(f"{folder}/ratings.parquet"))
    assert normalise(got.select("user_id", "item_id", "rating").collect()) == normalise(want.collect())


def test_refresh_recommendations(spark, folder):
    rows = _ratings()
    movies_df(spark, range(25)).write.parquet(f"{folder}/movies.parquet")
    got = _two_phase(spark, folder, sjobs.refresh_recommendations_stream, rows, RATINGS)
    want = jobs.recommend_all_users(spark, folder)
    assert normalise(got.collect()) == normalise(want.collect())


def test_rating_uploads(spark, folder):
    got = _two_phase(spark, folder, sjobs.stream_rating_uploads, RATING_FILE, LINES, name="upload_lines")
    want, _ = uploads.ingest_rating_lines(spark.createDataFrame(RATING_FILE, LINES))
    assert normalise(got.collect()) == normalise(want.collect())


def test_uploads_split_anywhere(spark, folder):
    """A header that comes last, and a re-upload that comes before the original."""
    lines = sorted(RATING_FILE, key=lambda row: (row[2] == 1, -row[0], row[2]))
    got = _two_phase(spark, folder, sjobs.stream_rating_uploads, lines, LINES, name="upload_lines")
    want, _ = uploads.ingest_rating_lines(spark.createDataFrame(RATING_FILE, LINES))
    assert normalise(got.collect()) == normalise(want.collect())


def test_days_are_utc_and_sums_survive_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(SnapshotStore, "COMPACT_EVERY", 2)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rated = spark.sql("SELECT timestamp_seconds(1577840400 + 86400 * (id % 2)) AS rated_at, id AS user_id FROM range(8)")
        for part in range(4):
            rows = rated.where(F.col("user_id") % 4 == part)
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")
        got = sjobs.daily_rating_counts_stream(spark, folder, max_files_per_trigger=1).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 2020-01-01 01:00 UTC is still the day before in New York.
    assert {str(r.day): (r.n_rows, r.n_users) for r in got} == {"2020-01-01": (4, 4), "2020-01-02": (4, 4)}


def test_requests_are_answered_once_from_current_recommendations(spark, folder, monkeypatch):
    rows = _ratings()
    users = sorted({row[0] for row in rows})
    movies_df(spark, range(25)).write.parquet(f"{folder}/movies.parquet")
    _write_parts(spark, folder, "ratings", rows[:900], RATINGS, 1)

    def ask(first):
        asked = [(first + user, user) for user in users] + [(first + 500, None)]
        spark.createDataFrame(asked, "request_id long, user_id long").coalesce(1).write.mode("append").parquet(
            f"{folder}/rating_requests.parquet"
        )

    def current(first):
        recs = jobs.recommend_all_users(spark, folder).collect()
        return [(first + r.user_id, r.rank, r.item_id) for r in recs]

    ask(0)
    # A write that was stopped half way leaves a folder without its success mark.
    write = sjobs.write_attempt
    monkeypatch.setattr(sjobs, "write_attempt", lambda df, path: (df.limit(0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/attempt=stopped"), 1 / 0))
    with pytest.raises(ZeroDivisionError):
        sjobs.serve_requests_stream(spark, folder)
    monkeypatch.setattr(sjobs, "write_attempt", write)
    sjobs.serve_requests_stream(spark, folder)
    expected = current(0)
    _write_parts(spark, folder, "ratings", rows[900:], RATINGS, 1)
    ask(1000)
    expected += current(1000)
    for _ in range(2):
        got = sjobs.serve_requests_stream(spark, folder).collect()
        assert sorted((r.request_id, r.rank, r.item_id) for r in got) == sorted(expected)


def test_late_rows_match_arrival_replay(spark):
    rows = _ratings(600)
    df = spark.createDataFrame(rows, RATINGS)
    delay = 86400
    got = sorted((r.user_id, str(r.received_at), r.late) for r in late_rows(df, delay).collect())
    order = sorted(rows, key=lambda r: r[4])
    best = None
    want = []
    for u, _, _, rated, got_at in order:
        late = rated is not None and best is not None and rated < best - datetime.timedelta(seconds=delay)
        want.append((u, str(got_at), late))
        if rated is not None:
            best = rated if best is None else max(best, rated)
    assert got == sorted(want)
