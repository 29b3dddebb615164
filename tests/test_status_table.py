"""Upserts into the status table are idempotent and order-free."""

import datetime as dt

from murmuration.plans.feed import status_upsert
from murmuration.operators.status_table import StatusTable
from murmuration.session import scratch_path


def _rows(spark, rows):
    schema = ("status_id long, user_id long, created_at timestamp, received_at timestamp, "
              "lang string, text string")
    return spark.createDataFrame(rows, schema)


def test_merge_keeps_first_and_last_delivery(spark):
    t0 = dt.datetime(2026, 3, 14, 6, 0, 0)
    def s(sec):
        return t0 + dt.timedelta(seconds=sec)
    # made-up statuses and deliveries
    a = [(1, 10, s(0), s(1), "en", "hi #a"), (2, 11, s(0), s(2), None, None)]
    b = [(1, 10, s(0), s(50), "en", "hi #a"), (1, 10, s(0), s(1), "en", "hi #a"),
         (3, 12, s(5), s(6), "es", " ")]
    table = StatusTable(spark, scratch_path(spark, "status-test"))
    table.merge(_rows(spark, b), "b")
    table.merge(_rows(spark, a), "a")
    first = sorted(tuple(r) for r in table.read().collect())
    table.merge(_rows(spark, a), "a-again")
    table.merge(_rows(spark, b), "b")
    assert sorted(tuple(r) for r in table.read().collect()) == first
    got = {r["status_id"]: r for r in table.read().collect()}
    assert len(got) == 3
    assert got[1]["first_received_at"] == s(1) and got[1]["last_received_at"] == s(50)
    assert got[2]["text"] is None and got[3]["text"] == " "


def test_merging_a_table_again_changes_nothing(spark, odd_tables):
    path = scratch_path(spark, "status-twice")
    once = sorted(map(tuple, status_upsert(spark, odd_tables, path).collect()), key=repr)
    assert sorted(map(tuple, status_upsert(spark, odd_tables, path).collect()), key=repr) == once
