"""Streaming jobs: batch splits, stops, restarts and retried batches change nothing."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from supportlens.functions.timestamps import as_ntz, trailing_week
from supportlens.operators.kpis import agent_report
from supportlens.operators.scope import scoped_facts
from supportlens.operators.snapshot import build_snapshot, latest_users
from supportlens.sources import logs
from supportlens.sources.pages import page_records, page_tickets, read_export_pages, validate_pages
from supportlens.plans.account import ACCOUNT, PAGES_AS_OF
from supportlens.streaming import agent_totals, state
from supportlens.streaming.snapshot_stream import refresh_snapshot
from supportlens.streaming.users_stream import user_directory
from supportlens.streaming.version_log import append_page_tickets, digest_index
from tests.conftest import assert_same_rows, tables_dir


def land_pages(spark, tables: str, folder: str, seqs) -> None:
    """Copies the given pages into a landing folder, one file per page."""
    pages = read_export_pages(spark, logs.table_path(tables, logs.EXPORT_PAGES))
    for seq in seqs:
        pages.where(F.col("page_seq") == seq).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"page-{seq}")
        )


def page_seqs(spark, tables: str) -> list[int]:
    pages = read_export_pages(spark, logs.table_path(tables, logs.EXPORT_PAGES))
    return sorted(r.page_seq for r in pages.select("page_seq").collect())


@pytest.fixture(scope="module")
def odd():
    return tables_dir("odd")


def expected_snapshot(spark, tables):
    flat = logs.read_logs(spark, tables)
    paged = page_records(read_export_pages(spark, logs.table_path(tables, logs.EXPORT_PAGES)))
    return build_snapshot(*(f.unionByName(p) for f, p in zip(flat, paged)))


def test_refresh_with_stop_and_restart_equals_batch(spark, scratch, odd):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    seqs = page_seqs(spark, odd)
    land_pages(spark, odd, landing, seqs[:2])
    first = refresh_snapshot(spark, logs.read_logs(spark, odd), f"{landing}/*", work, pages_per_batch=1)
    assert first.count() > 0
    land_pages(spark, odd, landing, seqs[2:])
    final = refresh_snapshot(spark, logs.read_logs(spark, odd), f"{landing}/*", work)
    assert_same_rows(final.collect(), expected_snapshot(spark, odd).collect())


def test_refresh_survives_a_failed_batch(spark, scratch, odd):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land_pages(spark, odd, landing, page_seqs(spark, odd))
    failed = []

    def fail_once(batch_id, snapshot):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated crash after the merge of batch 1")

    with pytest.raises(Exception):
        refresh_snapshot(spark, logs.read_logs(spark, odd), f"{landing}/*", work, 1, fail_once)
    final = refresh_snapshot(spark, logs.read_logs(spark, odd), f"{landing}/*", work, 1, fail_once)
    assert_same_rows(final.collect(), expected_snapshot(spark, odd).collect())


def test_user_directory_any_split(spark, scratch, odd):
    users = logs.read_user_log(spark, odd)
    landing = os.path.join(scratch, "users")
    # Late pages first: a version arriving after a newer one must still lose.
    for i, part in enumerate(users.randomSplit([1.0, 1.0, 1.0], seed=7)[::-1]):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part-{i}"))
    work = os.path.join(scratch, "work")
    got = user_directory(spark, f"{landing}/*", work, files_per_batch=1)
    assert_same_rows(got.collect(), latest_users(users).collect())
    again = user_directory(spark, f"{landing}/*", work)
    assert_same_rows(again.collect(), latest_users(users).collect())


def test_version_log_appends_each_record_once(spark, scratch, odd):
    landing = os.path.join(scratch, "landing")
    seqs = page_seqs(spark, odd)
    land_pages(spark, odd, landing, seqs[:2])
    log_dir, cp = os.path.join(scratch, "log"), os.path.join(scratch, "cp")
    append_page_tickets(spark, f"{landing}/*", log_dir, cp, pages_per_batch=1)
    land_pages(spark, odd, landing, seqs[2:])
    log = append_page_tickets(spark, f"{landing}/*", log_dir, cp)
    records = page_tickets(read_export_pages(spark, logs.table_path(odd, logs.EXPORT_PAGES)))
    fields = [c for c in records.columns if c not in ("page_seq", "page_pos")]
    assert log.count() == records.select(*fields).distinct().count()
    assert log.select(*fields).distinct().count() == log.count()


def test_refresh_from_json_page_documents(spark, scratch, odd):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    pages = read_export_pages(spark, logs.table_path(odd, logs.EXPORT_PAGES))
    for seq in page_seqs(spark, odd):
        pages.where(F.col("page_seq") == seq).coalesce(1).write.mode("overwrite").json(os.path.join(landing, f"page-{seq}"))
    got = refresh_snapshot(spark, logs.read_logs(spark, odd), f"{landing}/*", work, fmt="json")
    assert_same_rows(got.collect(), expected_snapshot(spark, odd).collect())


def test_per_batch_changes_replay_to_the_final_snapshot(spark, scratch, odd):
    from supportlens.streaming.snapshot_stream import refresh_with_changes

    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    land_pages(spark, odd, landing, page_seqs(spark, odd))
    changes = refresh_with_changes(spark, logs.read_logs(spark, odd), f"{landing}/*", work, pages_per_batch=1)
    batches = sorted({r.batch_id for r in changes.select("batch_id").collect()})
    assert len(batches) > 1
    ids = {r.ticket_id for r in build_snapshot(*logs.read_logs(spark, odd)).select("ticket_id").collect()}
    for b in batches:
        rows = changes.where(F.col("batch_id") == b).collect()
        for r in rows:
            if r.change == "insert":
                assert r.ticket_id not in ids
                ids.add(r.ticket_id)
            elif r.change == "delete":
                ids.remove(r.ticket_id)
            else:
                assert r.ticket_id in ids
    final = {r.ticket_id for r in expected_snapshot(spark, odd).select("ticket_id").collect()}
    assert ids == final


def test_state_stays_bounded_and_whole_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    monkeypatch.setattr(state, "SLOTS", 8)
    schema = "id long, updated_at string, name string, page_seq long, page_pos int"

    def user(i, batch):
        return spark.createDataFrame([(i, f"2024-07-01T00:00:{batch:02d}Z", f"batch {batch}", batch, 0)], schema)

    kept = state.KeyedState(spark, scratch, {"users": "id"})
    kept.seed({"users": user(0, 0)})
    for batch in range(20):
        kept.merge(batch, {"users": user(batch % 5, batch)})
        if batch % 6 == 0:
            # As after a crash: the batch runs again.
            kept.merge(batch, {"users": user(batch % 5, batch)})
    assert {r.id: r.name for r in kept.current()["users"].collect()} == {i: f"batch {15 + i}" for i in range(5)}
    assert len(os.listdir(scratch)) == 8


def test_version_log_batches_read_digests_not_texts(spark, scratch, odd):
    landing, log_dir, cp = (os.path.join(scratch, name) for name in ("landing", "log", "cp"))
    seqs = page_seqs(spark, odd)
    land_pages(spark, odd, landing, seqs)
    append_page_tickets(spark, f"{landing}/*", log_dir, cp, pages_per_batch=2)
    held = digest_index(spark, cp).current()["records"]
    assert held.count() == spark.read.parquet(log_dir).count()
    assert set(held.columns) == {"prefix", "digest", "updated_at", "page_seq", "page_pos"}
    plan = held.where("prefix in ('0', 'a')")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [prefix" in plan


def test_agent_table_from_changes_equals_the_whole_computation(spark, scratch, odd, monkeypatch):
    monkeypatch.setattr(agent_totals, "FOLDER_IDS", 50)
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    seqs = page_seqs(spark, odd)
    land_pages(spark, odd, landing, seqs[:3])
    window = trailing_week(as_ntz(PAGES_AS_OF))
    failed = []

    def fail_once(batch_id, table):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("simulated crash after batch 1")

    def refresh():
        return agent_totals.refresh_agent_table(spark, logs.read_logs(spark, odd), f"{landing}/*", work, ACCOUNT, window, 1, fail_once)

    with pytest.raises(Exception):
        refresh()
    land_pages(spark, odd, landing, seqs[3:])
    got = refresh()
    want = agent_report(scoped_facts(expected_snapshot(spark, odd), ACCOUNT, *window), ACCOUNT)
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())


@pytest.mark.parametrize("merge_every", [1, 20])
def test_state_writes_only_what_a_batch_brings(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(state, "MERGE_EVERY", merge_every)
    kept = state.KeyedState(spark, scratch, {"users": "id"})

    def users(ids, name, page):
        return spark.createDataFrame([(i, "2024-07-01T00:00:00Z", name, page, 0) for i in ids], "id long, updated_at string, name string, page_seq long, page_pos int")

    kept.seed({"users": users(range(100), "old", 1)})
    for batch in range(3):
        kept.merge(batch, {"users": users([batch], "new", 2 + batch)})
    kept.merge(2, {"users": users([2], "new", 4)})
    rows = [spark.read.parquet(kept.table_path(batch, "users")).count() for batch in range(3)]
    assert rows == ([1, 1, 1] if merge_every == 20 else [1, 100, 1])
    now = {r.id: r.name for r in kept.current()["users"].collect()}
    assert now == {i: "new" if i < 3 else "old" for i in range(100)}


def test_json_pages_read_alike_in_batch_and_stream(spark, scratch):
    # Made-up pages without page_seq: the later file wins, and a rating may be a plain word.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for page, status in ((1, "open"), (2, "pending")):
        ticket = {"id": 1, "updated_at": "2025-04-01T00:00:00Z", "status": status, "satisfaction_rating": "none"}
        with open(os.path.join(landing, f"page-{page}.json"), "w") as file:
            json.dump({"url": f"u{page}", "tickets": [ticket]}, file)
    pages = read_export_pages(spark, landing, "json")
    assert all(r.valid for r in validate_pages(pages).collect())
    batch = build_snapshot(*page_records(pages)).collect()
    none = tuple(log.limit(0) for log in logs.read_logs(spark, tables_dir("odd")))
    work = os.path.join(scratch, "work")
    assert [r.status for r in batch] == ["pending"]
    assert refresh_snapshot(spark, none, landing, work, fmt="json").collect() == batch
    with open(os.path.join(landing, "page-3.json"), "w") as file:
        file.write('{"url": "u3", "tickets": [{"id": 1, "sta')
    with pytest.raises(Exception, match="do not parse"):
        refresh_snapshot(spark, none, landing, work, fmt="json")
