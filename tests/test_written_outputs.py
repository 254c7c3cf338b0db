"""Jobs that write their outputs: the written parts add up to the result."""

from __future__ import annotations

import os
import tempfile

from tablewright.plans import flights
from tablewright.sources import read_table


def test_boarding_check_writes_clean_and_quarantine(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    target = tempfile.mkdtemp(prefix="boarding-", dir="/tmp")
    checked = flights.boarding_check(
        read_table(spark, base, "boarding_passes"), read_table(spark, base, "flights"),
        read_table(spark, base, "ticket_flights"), target,
    )
    clean = spark.read.parquet(f"{target}/clean")
    quarantine = spark.read.parquet(f"{target}/quarantine")
    passes = read_table(spark, base, "boarding_passes")
    assert clean.count() + quarantine.count() == passes.count() == checked.count()
    assert "reason" not in clean.columns
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"unknown_flight", "no_ticket_leg", "not_flown"} and reasons
    assert quarantine.where("reason IS NULL").count() == 0
