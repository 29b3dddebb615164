"""Feed jobs replayed from files in arrival order, stopped and resumed.

The feed is cut into files by arrival time, and a job takes one file per micro-batch.  It is
stopped half-way, with its last batch undone as if the stop had come before the batch was
recorded, and goes on when the other files have arrived.  Results must equal the batch answer.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from murmuration.functions.text import hashtags
from murmuration.operators.sentiment import text_margin
from murmuration.operators.statuses import distinct_statuses
from murmuration.plans import streams
from murmuration.session import scratch_path
from murmuration.sources.tables import read_table
from murmuration.streaming import jobs
from murmuration.streaming.feed_stream import FEED_SCHEMA, read_feed_stream
from tests.compare import assert_same, duck

SLICES = 4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_slices(spark, request):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    order = Window.orderBy("received_at", "status_id")
    cut = read_table(spark, tables, "feed_posts").withColumn("slice", F.ntile(SLICES).over(order)).persist()
    base = tempfile.mkdtemp(prefix="feed-slices-")
    files = []
    for i in range(SLICES):
        path = os.path.join(base, f"slice-{i}")
        cut.where(F.col("slice") == i + 1).drop("slice").coalesce(1).write.parquet(path)
        files += [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    cut.unpersist()
    return tables, files


def _forget_last_batch(checkpoint):
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _replay(spark, job, files):
    inbox = tempfile.mkdtemp(prefix="feed-stream-")
    for part in (files[:SLICES // 2], files[SLICES // 2:]):
        for f in part:
            os.link(f, os.path.join(inbox, f"{files.index(f)}.parquet"))
        job.run(read_feed_stream(spark, inbox, max_files_per_trigger=1), trigger_seconds=None)
        _forget_last_batch(f"{job.root}/checkpoint")
    job.run(read_feed_stream(spark, inbox, max_files_per_trigger=1), trigger_seconds=None)
    return job


@pytest.mark.parametrize("make,sql", [
    (jobs.trending_job, streams.TRENDING_HASHTAGS_STREAM_SQL),
    (jobs.text_stats_job, streams.WINDOW_TEXT_STATS_STREAM_SQL),
    (lambda spark, root: jobs.text_stats_job(spark, root, 1, 1),
     f"SELECT *, window_start + INTERVAL 1 SECOND AS window_end FROM ({streams.BATCH_TEXT_STATS_STREAM_SQL})"),
    (jobs.hashtag_window_counts_job, streams.HASHTAG_WINDOW_COUNTS_STREAM_SQL),
    (jobs.StatusIngest, streams.FEED_INGEST_STREAM_SQL),
    (jobs.AuthorSessions, streams.AUTHOR_SESSIONS_STREAM_SQL),
], ids=["trending", "text-stats", "second-stats", "tag-counts", "ingest", "sessions"])
def test_resumed_job_equals_the_batch_answer(spark, feed_slices, make, sql):
    tables, files = feed_slices
    job = _replay(spark, make(spark, scratch_path(spark, "t-job")), files)
    assert assert_same(job.result(), tables, sql) > 0


def test_late_statuses_are_set_aside(spark, feed_slices):
    tables, files = feed_slices
    job = _replay(spark, jobs.EventTimeTrending(spark, scratch_path(spark, "t-event")), files)
    assert_same(job.result(), tables, streams.EVENT_TIME_TRENDING_HASHTAGS_STREAM_SQL)
    late_sql = ("SELECT status_id, any_value(created_at) AS created_at, "
                "min(received_at) AS arrival FROM feed_posts GROUP BY status_id "
                "HAVING epoch_us(min(received_at)) - epoch_us(any_value(created_at)) > 1800000000")
    assert assert_same(job.late(), tables, late_sql) > 0


def test_preview_limits_each_second(spark, feed_slices):
    tables, files = feed_slices
    got = _replay(spark, jobs.FeedPreview(spark, scratch_path(spark, "t-preview"), 2), files).result()
    per_second = {r["batch_start"]: r["count"] for r in got.groupBy("batch_start").count().collect()}
    wanted = duck(tables, "SELECT time_bucket(INTERVAL 1 SECOND, a) AS s, least(count(*), 2) AS n FROM "
                          "(SELECT min(received_at) AS a FROM feed_posts GROUP BY status_id) GROUP BY s")
    assert per_second == {s.tz_localize(None).to_pydatetime(): n for s, n in zip(wanted["s"], wanted["n"])}
    assert got.select("status_id").distinct().count() == got.count()


def _deliver(spark, inbox, deliveries):
    start = dt.datetime(2026, 1, 1)
    rows = [(status, 1, start, start + dt.timedelta(seconds=s), "en", text) for status, s, text in deliveries]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


def test_redeliveries_of_any_age_are_recognised(spark):
    root, inbox = scratch_path(spark, "t-ingest"), scratch_path(spark, "t-inbox")
    job = jobs.StatusIngest(spark, root)
    # made-up deliveries: a missing text comes later, and one status comes again after a year
    for batch in ([(1, 0, "a"), (9, 5, None), (9, 9, None)], [(1, 30, "a"), (3, 31, "c")],
                  [(9, 40, "b"), (2000, 41, "d")], [(9, 31_536_000, "b")]):
        _deliver(spark, inbox, batch)
        job.run(read_feed_stream(spark, inbox), trigger_seconds=None)
    got = [(r["status_id"], r["first_received_at"].second, r["text"]) for r in job.result().collect()]
    assert sorted(got) == [(1, 0, "a"), (3, 31, "c"), (9, 5, "b"), (2000, 41, "d")]
    assert job.written().count() == 5  # the late text has a row of its own, the last delivery none


def test_leader_is_reported_per_hour(spark):
    root, inbox = scratch_path(spark, "t-leader"), scratch_path(spark, "t-hours")
    job = jobs.HashtagLeader(spark, root)
    # made-up deliveries: no tag in the first hour; the last run reads two hours at once
    for batch in ([(1, 0, "x"), (1, 1, "x")], [(2, 3600, "#b #b"), (3, 3700, None)],
                  [(3, 7200, "#a #a #a"), (4, 7300, "#b"), (2, 10800, "#b #b"), (5, 10801, "#b")]):
        _deliver(spark, inbox, batch)
        job.run(read_feed_stream(spark, inbox), trigger_seconds=None)
    assert [tuple(r)[1:] for r in job.result().orderBy("run_hour").collect()] == [
        (2, 1, 1, None, None), (2, 2, 3, "#b", 2), (2, 1, 4, "#a", 3), (2, 1, 5, "#b", 4)]


def test_sentiment_of_trending_tags(spark, feed_slices):
    tables, files = feed_slices
    weights = spark.createDataFrame([(f, 1.0 if f % 3 else -1.0) for f in range(10000)], "feature int, weight double")
    job = _replay(spark, jobs.trending_sentiment_job(spark, scratch_path(spark, "t-scored"), weights), files)
    statuses = distinct_statuses(read_table(spark, tables, "feed_posts"), "text").where("text is not null")
    counts = {}
    for at, tags, margin in statuses.select(F.unix_micros("first_received_at"), hashtags("text"),
                                            text_margin("text", weights)).collect():
        pane = at // 30_000_000
        for window in range(pane - 9, pane + 1):
            for tag in set(tags):
                n = counts.setdefault(window, {}).setdefault(tag, [0, 0, 0])
                n[0] += tags.count(tag)
                n[1] += 1
                n[2] += margin > 0
    wanted = {(window * 30, rank): (tag, posts, positive) for window, tags in counts.items()
              for rank, (tag, (_, posts, positive)) in
              enumerate(sorted(tags.items(), key=lambda t: (-t[1][0], t[0]))[:10], 1)}
    got = {(r[0], r["rank"]): (r["tag"], r["n_posts"], r["n_positive"]) for r in job.result().select(
        F.unix_seconds("window_start"), "rank", "tag", "n_posts", "n_positive").collect()}
    assert got == wanted


def test_a_registered_job_goes_on_under_its_root(spark, tables):
    root = scratch_path(spark, "t-resumed")
    once = sorted(map(tuple, streams.trending_hashtags_stream(spark, tables, root).collect()))
    assert sorted(map(tuple, streams.trending_hashtags_stream(spark, tables, root).collect())) == once
