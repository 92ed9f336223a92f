"""Sinks round-trip, page validation refuses bad input, cursor chains, approximate KPIs."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from supportlens.plans import page_jobs, report_jobs, snapshot_jobs
from supportlens.plans.account import ACCOUNT, PAGES_AS_OF
from supportlens.schemas import EXPORT_PAGE
from supportlens.sources.pages import page_chain_order, read_export_pages, validate_pages
from supportlens.sources.sinks import read_csv_text, write_csv, write_partitioned
from tests.conftest import duck, tables_dir


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up text with separators, quotes and line breaks.
    rows = [(1, 'a, "quoted" word', ["x", "y"]), (2, "two\nlines", None), (3, None, [])]
    df = spark.createDataFrame(rows, "id bigint, note string, tags array<string>")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = {r.id: r for r in read_csv_text(spark, path).collect()}
    assert back["1"].note == 'a, "quoted" word' and json.loads(back["1"].tags) == ["x", "y"]
    assert back["2"].note == "two\nlines"
    assert back["3"].note in (None, "") and back["3"].tags == "[]"


def test_snapshot_csv_export_has_every_snapshot_row(spark):
    tables = tables_dir("sf0.01")
    exported = page_jobs.snapshot_csv_export(spark, tables)
    snapshot = snapshot_jobs.ticket_snapshot(spark, tables)
    assert exported.columns == snapshot.columns
    assert all(t == "string" for _, t in exported.dtypes)
    assert exported.count() == snapshot.count()
    assert exported.select("ticket_id").distinct().count() == snapshot.count()


def test_partitioned_rerun_replaces_only_its_partition(spark, scratch):
    path = os.path.join(scratch, "reports")
    write_partitioned(spark.createDataFrame([("2025-03-03", 1), ("2025-03-10", 2)], "p string, v int"), path, "p", ["2025-03-03", "2025-03-10"])
    write_partitioned(spark.createDataFrame([("2025-03-10", 3)], "p string, v int"), path, "p", ["2025-03-10"])
    got = sorted((str(r.p), r.v) for r in spark.read.parquet(path).collect())
    assert got == [("2025-03-03", 1), ("2025-03-10", 3)]
    write_partitioned(spark.createDataFrame([], "p string, v int"), path, "p", ["2025-03-10"])
    assert [(str(r.p), r.v) for r in spark.read.parquet(path).collect()] == [("2025-03-03", 1)]


def test_csv_keeps_outer_spaces_of_every_text(spark):
    tables = tables_dir("odd")
    exported = page_jobs.snapshot_csv_export(spark, tables).select("ticket_id", "name", "custom_fields")
    snapshot = snapshot_jobs.ticket_snapshot(spark, tables).selectExpr("cast(ticket_id as string) ticket_id", "name", "custom_fields")
    filled = [sorted(map(tuple, df.fillna("").collect())) for df in (exported, snapshot)]
    assert filled[0] == filled[1]


@pytest.mark.parametrize("start", [1, 9])
def test_chain_into_a_loop_keeps_every_page(spark, start):
    """A made-up chain that leads into the loop x, y, z, fetched before or after it."""
    rows = [(start, "s", "x"), (2, "x", "y"), (3, "y", "z"), (4, "z", "x")]
    pages = spark.createDataFrame(rows, "page_seq long, url string, next_page string")
    found = sorted((r.hop, r.url, r.chain_start) for r in page_chain_order(pages).collect())
    assert found == [(0, "s", start), (1, "x", start), (2, "y", start), (3, "z", start)]


def test_weekly_job_refuses_a_page_without_tickets(spark, scratch):
    pages = read_export_pages(spark, os.path.join(tables_dir("sf0.001"), "export_pages.parquet"))
    broken = pages.withColumn("tickets", F.when(F.col("page_seq") == F.lit(10000000), F.lit(None)).otherwise(F.col("tickets")))
    path = os.path.join(scratch, "pages")
    broken.write.parquet(path)
    with pytest.raises(ValueError, match="without a tickets array"):
        page_jobs.run_weekly_report(spark, path, os.path.join(scratch, "out"), PAGES_AS_OF, ACCOUNT)


def test_json_pages_flag_documents_that_do_not_parse(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    good = {"url": "u1", "next_page": "u1", "end_of_stream": True, "tickets": [], "fetched_at": "2025-04-07T01:00:00"}
    with open(os.path.join(folder, "page-1.json"), "w") as f:
        json.dump(good, f)
    with open(os.path.join(folder, "page-2.json"), "w") as f:
        f.write('{"url": "u2", "tickets": [')  # made-up truncated document
    checks = {r.page_seq: r for r in validate_pages(read_export_pages(spark, folder, fmt="json")).collect()}
    assert checks[1].valid and checks[1].tickets == 0 and checks[1].last_page
    assert not checks[2].valid


def test_chain_walk_on_made_up_pages(spark):
    # Two chains; page 4 is a repeated fetch of b, and e ends by naming itself.
    rows = [(1, "a", "b"), (2, "b", "c"), (3, "c", None), (4, "b", "c"), (5, "d", "e"), (6, "e", "e")]
    pages = spark.createDataFrame(
        [(s, None, u, n, False, [], None, None) for s, u, n in rows], EXPORT_PAGE
    )
    got = sorted(tuple(r) for r in page_chain_order(pages).collect())
    assert got == [(1, 0, 1, "a"), (1, 1, 2, "b"), (1, 2, 3, "c"), (5, 0, 5, "d"), (5, 1, 6, "e")]


def test_reply_time_quantiles_are_within_rank_tolerance(spark):
    tables = tables_dir("sf0.01")
    got = {r.name: r for r in report_jobs.agent_reply_time_quantiles(spark, tables).collect()}
    con = duck(tables)
    from supportlens.plans.duckdb_sql import _with, snapshot_ctes

    exact = con.execute(
        _with(snapshot_ctes())
        + """ SELECT name, list_sort(list(reply_time_in_minutes.business)) FROM snapshot
        WHERE status IN ('closed', 'solved') AND name IS NOT NULL AND reply_time_in_minutes.business IS NOT NULL
        GROUP BY name"""
    ).fetchall()
    assert set(got) == {n for n, _ in exact}
    for name, values in exact:
        n = len(values)
        assert got[name].tickets == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[name].p50_reply_minutes), (0.9, got[name].p90_reply_minutes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - target) <= slack for r in ranks), (name, q)


def test_distinct_requesters_within_five_percent(spark):
    tables = tables_dir("sf0.01")
    got = {r.name: r for r in report_jobs.distinct_requesters_per_agent(spark, tables).collect()}
    from supportlens.plans.duckdb_sql import _with, snapshot_ctes

    exact = duck(tables).execute(
        _with(snapshot_ctes())
        + " SELECT name, count(*), count(DISTINCT requester_id) FROM snapshot WHERE name IS NOT NULL GROUP BY name"
    ).fetchall()
    assert set(got) == {n for n, _, _ in exact}
    for name, tickets, distinct in exact:
        assert got[name].tickets == tickets
        assert abs(got[name].requesters_estimate - distinct) <= 0.05 * distinct


def test_long_shuffled_chain_and_a_loop_without_start(spark):
    # A made-up chain of 100 pages, fetched out of order, plus a 3-page loop nothing leads into.
    n = 100
    rows = [(1000 + (i * 37) % n, f"p{i}", f"p{i + 1}" if i < n - 1 else None) for i in range(n)]
    rows += [(5000, "x", "y"), (5001, "y", "z"), (5002, "z", "x")]
    pages = spark.createDataFrame([(s, None, u, nx, False, [], None, None) for s, u, nx in rows], EXPORT_PAGE)
    got = {r.url: (r.chain_start, r.hop, r.page_seq) for r in page_chain_order(pages).collect()}
    start = 1000
    assert got == {f"p{i}": (start, i, 1000 + (i * 37) % n) for i in range(n)}


def test_weekly_job_reads_json_page_documents(spark, scratch):
    tables = tables_dir("sf0.01")
    pages = read_export_pages(spark, os.path.join(tables, "export_pages.parquet"))
    landing = os.path.join(scratch, "json-pages")
    seqs = sorted(r.page_seq for r in pages.select("page_seq").collect())
    for seq in seqs:
        pages.where(F.col("page_seq") == seq).coalesce(1).write.json(os.path.join(landing, f"page-{seq}"))
    from_json = page_jobs.run_weekly_report(
        spark, f"{landing}/*", os.path.join(scratch, "out-json"), PAGES_AS_OF, ACCOUNT, fmt="json"
    )
    from_parquet = page_jobs.weekly_support_report(spark, tables)
    from tests.conftest import sorted_rows

    assert sorted_rows(from_json.collect()) == sorted_rows(from_parquet.collect())
