"""Streaming jobs over input split into several arriving files, with restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewright.operators import versions
from tablewright.operators.versions import committed
from tablewright.streaming import jobs
from tests.compare import assert_same, duck

SMALL = "sf0.001"


def split_copy(src_base: str, table: str, parts: int, others=()) -> tuple[str, list[str]]:
    """A new base folder where ``table`` is a folder of ``parts`` files in stored order.

    Files are written oldest first, so a stream reading one file per batch
    sees the rows in their stored order.  Returns the base and the file paths.
    """
    base = tempfile.mkdtemp(prefix="stream-input-", dir="/tmp")
    data = pq.read_table(os.path.join(src_base, f"{table}.parquet"))
    folder = os.path.join(base, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    for other in others:
        shutil.copy(os.path.join(src_base, f"{other}.parquet"), base)
    return base, files


def hide(files):
    """Move files out of the watched folder (to bring them back later)."""
    spare = tempfile.mkdtemp(prefix="stream-later-", dir="/tmp")
    moved = []
    for f in files:
        dst = os.path.join(spare, os.path.basename(f))
        shutil.move(f, dst)
        moved.append((dst, f))
    return moved


def restore(moved):
    for i, (src, dst) in enumerate(moved):
        shutil.move(src, dst)
        stamp = time.time() + i
        os.utime(dst, (stamp, stamp))


@pytest.fixture(scope="module")
def small(data_dir):
    path = os.path.join(data_dir, SMALL)
    return path, duck(path)


def _root():
    return tempfile.mkdtemp(prefix="stream-target-", dir="/tmp")


def test_upsert_many_batches_equals_one_pass(spark, small):
    src, con = small
    base, _ = split_copy(src, "covid_deaths", 5)
    out = jobs.upsert_reports(spark, base, _root(), files_per_batch=1)
    assert_same(out, con, jobs.REPORT_UPSERT_SQL)


def test_upsert_restart_and_rerun(spark, small):
    src, con = small
    base, files = split_copy(src, "covid_deaths", 6)
    later = hide(files[3:])
    root = _root()
    jobs.upsert_reports(spark, base, root, files_per_batch=1)
    restore(later)
    out = jobs.upsert_reports(spark, base, root, files_per_batch=1)
    assert_same(out, con, jobs.REPORT_UPSERT_SQL)
    # The same input loaded again by a new stream changes nothing.
    again = jobs.upsert_reports(spark, base, root, checkpoint=os.path.join(root, "_second"))
    assert_same(again, con, jobs.REPORT_UPSERT_SQL)


def test_weekly_cases_revisions_update_emitted_weeks(spark, small):
    src, con = small
    base, files = split_copy(src, "covid_deaths", 6)
    later = hide(files[4:])
    root = _root()
    jobs.weekly_cases_stream(spark, base, root, files_per_batch=1)
    restore(later)
    out = jobs.weekly_cases_stream(spark, base, root, files_per_batch=1)
    assert_same(out, con, jobs.WEEKLY_CASES_STREAM_SQL)


def _add_bad_payments(base: str, files: list[str]) -> None:
    """Append made-up payments: one of an unknown customer, one of an unknown rental."""
    data = pq.read_table(files[0])
    known = data.column("customer_id")[0].as_py()
    first = data.slice(0, 2).to_pylist()
    first[0].update(payment_id=-1, customer_id=-77)
    first[1].update(payment_id=-2, customer_id=known, rental_id=-99)
    path = os.path.join(base, "payment.parquet", "part-999.parquet")
    pq.write_table(pa.Table.from_pylist(first, schema=data.schema), path)
    files.append(path)


@pytest.mark.parametrize("merge_after", [2, 100])
def test_payment_load_restart_and_rerun(spark, small, monkeypatch, merge_after):
    monkeypatch.setattr(versions, "MERGE_AFTER", merge_after)
    src, con = small
    base, files = split_copy(src, "payment", 5, others=("film_customer", "rental"))
    _add_bad_payments(base, files)
    later = hide(files[2:])
    root = _root()
    jobs.load_payments(spark, base, root, files_per_batch=1)
    restore(later)
    out = jobs.load_payments(spark, base, root, files_per_batch=1)
    assert_same(out, con, jobs.PAYMENT_LOAD_SQL)
    again = jobs.load_payments(spark, base, root, checkpoint=os.path.join(root, "_second"))
    assert_same(again, con, jobs.PAYMENT_LOAD_SQL)
    q = jobs.quarantined_payments(spark, root)
    reasons = {(r.payment_id, r.reason) for r in q.where("payment_id < 0").collect()}
    assert reasons == {(-1, "unknown_customer"), (-2, "unknown_rental")}
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"unknown_customer", "unknown_rental"}
    assert q.count() == q.distinct().count()


@pytest.mark.parametrize("merge_after", [2, 100])
def test_daily_revenue_restart(spark, small, monkeypatch, merge_after):
    monkeypatch.setattr(versions, "MERGE_AFTER", merge_after)
    src, con = small
    base, files = split_copy(src, "payment", 4, others=("rental", "inventory"))
    later = hide(files[2:])
    root = _root()
    jobs.daily_revenue_stream(spark, base, root, files_per_batch=1)
    restore(later)
    out = jobs.daily_revenue_stream(spark, base, root, files_per_batch=1)
    assert_same(out, con, jobs.DAILY_REVENUE_STREAM_SQL)
    # The same input read again by a new stream counts nothing twice.
    again = jobs.daily_revenue_stream(spark, base, root, checkpoint=os.path.join(root, "_second"))
    assert_same(again, con, jobs.DAILY_REVENUE_STREAM_SQL)
    assert not os.path.exists(os.path.join(root, "_checkpoint", "state"))


def test_a_batch_writes_only_its_own_payments(spark, small):
    src, con = small
    base, files = split_copy(src, "payment", 3, others=("film_customer", "rental", "inventory"))
    # Ids far apart make no further folders.
    for path in files:
        table = pq.read_table(path)
        ids = pc.multiply(table.column("payment_id"), 1 << 40)
        pq.write_table(table.set_column(0, table.schema.field(0), ids), path)
    rows = [pq.read_metadata(f).num_rows for f in files]
    for run, name in ((jobs.load_payments, "checked"), (jobs.daily_revenue_stream, "counted")):
        root = _root()
        run(spark, base, root, files_per_batch=1)
        parts = committed(spark, root).where(f"tbl = '{name}-0'").orderBy("tag").collect()
        assert len(parts) == len(rows)
        written = [spark.read.parquet(p.path).count() for p in parts]
        assert all(0.9 * n < w <= n for n, w in zip(rows, written))


def test_upsert_survives_a_crash_between_commit_and_checkpoint(spark, small, monkeypatch):
    src, con = small
    base, _ = split_copy(src, "covid_deaths", 4)
    root = _root()
    real = jobs.commit_version
    calls = {"n": 0}

    def commit_then_crash(*args, **kwargs):
        path = real(*args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the commit of the second batch")
        return path

    monkeypatch.setattr(jobs, "commit_version", commit_then_crash)
    with pytest.raises(Exception):
        jobs.upsert_reports(spark, base, root, files_per_batch=1)
    monkeypatch.setattr(jobs, "commit_version", real)
    out = jobs.upsert_reports(spark, base, root, files_per_batch=1)
    assert_same(out, con, jobs.REPORT_UPSERT_SQL)
    # The replayed batch was recognised: every batch id was committed once.
    commits = committed(spark, root).select("tag", "version").distinct().collect()
    tags = [r.tag for r in commits]
    assert len(tags) == len(set(tags)) == 4
