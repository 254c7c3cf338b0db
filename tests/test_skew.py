"""A group of copies holding most rows does not land in one task.

A child Spark session writes its event log to a scratch folder; the test
reads the shuffle records read by each task from it.
"""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys
import tempfile
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans import films

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _skewed(src: str, table: str, copies: int) -> str:
    """``table`` plus ``copies`` made-up repeats of its first row.

    Sales get new ids (repeat entries of one sale); reports stay exact
    copies (one location-day reported again and again).
    """
    base = tempfile.mkdtemp(prefix="skew-", dir="/tmp")
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    first = data.slice(0, 1).to_pylist()[0]
    if table == "housing_sales":
        top = max(data.column("unique_id").to_pylist())
        extra = [dict(first, unique_id=top + 1 + i) for i in range(copies)]
    else:
        extra = [dict(first) for _ in range(copies)]
    out = pa.concat_tables([data, pa.Table.from_pylist(extra, schema=data.schema)])
    pq.write_table(out, os.path.join(base, f"{table}.parquet"), row_group_size=2000)
    return base


CASES = {
    "drop_duplicates": ("housing_sales", 6000, "from tablewright.plans.housing import drop_duplicates as job"),
    "find_duplicates": ("housing_sales", 6000, "from tablewright.plans.housing import find_duplicates as job"),
    "peak_deaths": ("covid_deaths", 15000, "from tablewright.plans.covid import peak_deaths as job"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_hot_group_of_copies_is_spread(data_dir, case):
    table, copies, load = CASES[case]
    base = _skewed(os.path.join(data_dir, "sf0.01"), table, copies)
    logs = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import SparkSession
        {load}
        from tablewright.sources import read_table
        spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
                 .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", {logs!r})
                 .config("spark.eventLog.compress", "false")
                 .config("spark.checkpoint.dir", {logs!r} + "-work")
                 .config("spark.sql.shuffle.partitions", "8")
                 .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
                 .config("spark.sql.files.maxPartitionBytes", "65536").getOrCreate())
        kept = job(read_table(spark, {base!r}, {table!r}))
        print("ROWS", kept.count())
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    reads = []
    for path in glob.glob(os.path.join(logs, "**", "*"), recursive=True):
        if not os.path.isfile(path):
            continue
        with open(path) as fh:
            for line in fh:
                event = json.loads(line)
                if event.get("Event") == "SparkListenerTaskEnd":
                    metrics = event.get("Task Metrics") or {}
                    reads.append(metrics.get("Shuffle Read Metrics", {}).get("Total Records Read", 0))
    total = pq.read_metadata(os.path.join(base, f"{table}.parquet")).num_rows
    assert reads and copies > total / 2
    # Removal folds the copies map-side, the latest-report selection limits each
    # group before the shuffle, numbering range-sorts them over several tasks:
    # no task reads even a third of the hot group.
    assert max(reads) < copies / 3, (max(reads), copies, total)


def test_films_of_busy_customers_are_paired_in_blocks(spark, data_dir, monkeypatch):
    """Two accounts that rented everything: the pairs of the second one are made in many small groups."""
    monkeypatch.setattr(films, "FILM_BLOCK", 20)
    inventory = spark.range(300).select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id"))
    rental = spark.range(900).select((F.col("id") % 300).alias("inventory_id"), (F.floor(F.col("id") / 300)).alias("customer_id"))
    got = films.rented_together(rental, inventory)
    assert got.count() == 1500 and {r.customers for r in got.collect()} == {3}
    assert {r.other_film_id for r in got.where("film_id = 200").collect()} == {0, 1, 2, 3, 4}


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_films_of_many_customers_are_counted_over_all_tasks(spark, monkeypatch, at_least):
    """Film 0, which everyone rented, is too popular for one group; all counts stay exact."""
    monkeypatch.setattr(films, "GROUP_FILMS", 150)
    rented = {c: {0, *((c * k) % 23 for k in range(1, 3 + c % 7))} for c in range(40)} | {40: set(range(23))}
    inventory = spark.range(23).select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id"))
    rental = spark.createDataFrame([(c, f) for c, own in rented.items() for f in own], "customer_id long, inventory_id long")
    expected = set()
    for a in range(23):
        shared = {b: sum({a, b} <= own for own in rented.values()) for b in range(23) if b != a}
        best = sorted((-n, b) for b, n in shared.items() if n >= at_least)[:5]
        expected |= {(a, place, b, -n) for place, (n, b) in enumerate(best, 1)}
    assert {tuple(r) for r in films.rented_together(rental, inventory, at_least=at_least).collect()} == expected


def test_pairs_of_films_are_not_shuffled():
    """300 customers with 100 of 2000 films each have about 1.5 million pairs of films."""
    logs = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {ROOT!r})
        from pyspark.sql import functions as F
        from tablewright.plans.films import rented_together
        from tablewright.session import builder
        spark = (builder(cores="4").config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", {logs!r})
                 .config("spark.eventLog.compress", "false").getOrCreate())
        inventory = spark.range(2000).select(F.col("id").alias("inventory_id"), F.col("id").alias("film_id"))
        rental = spark.range(30000).select((F.col("id") % 300).alias("customer_id"),
                                           F.pmod(F.xxhash64("id"), F.lit(2000)).alias("inventory_id"))
        rented_together(rental, inventory).collect()
        spark.stop()
    """)
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    written, size = [], 0
    for path in filter(os.path.isfile, glob.glob(os.path.join(logs, "**", "*"), recursive=True)):
        with open(path) as fh:
            ends = [event for event in map(json.loads, fh) if event.get("Event") == "SparkListenerTaskEnd"] if "local-" in path else []
        written += [(e.get("Task Metrics") or {}).get("Shuffle Write Metrics", {}).get("Shuffle Records Written", 0) for e in ends]
        size += sum((e.get("Task Metrics") or {}).get("Shuffle Write Metrics", {}).get("Shuffle Bytes Written", 0) for e in ends)
    assert 0 < sum(written) < 300_000
    # A customer's films are sent once for each part of the catalogue, not the whole list with each few films.
    assert size < 1_400_000
