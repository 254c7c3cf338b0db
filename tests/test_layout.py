"""Layout jobs keep every row and write files that let lookups skip data."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import tempfile

import pyarrow.parquet as pq

from tablewright.plans import covid, housing
from tablewright.sources import read_table


def _files(path):
    return sorted(glob.glob(os.path.join(path, "*.parquet")))


def _ranges(path, column):
    out = []
    for f in _files(path):
        col = pq.read_table(f, columns=[column]).column(column).to_pylist()
        out.append((f, col))
    return out


def test_covid_layout_is_clustered(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    target = tempfile.mkdtemp(prefix="layout-", dir="/tmp") + "/copy"
    back = covid.cluster_reports(read_table(spark, base, "covid_deaths"), target, files=4)
    src = read_table(spark, base, "covid_deaths")
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    files = _files(target)
    assert len(files) >= 2
    bounds = []
    for f in files:
        t = pq.read_table(f, columns=["location", "date"]).to_pylist()
        keys = [(r["location"], r["date"]) for r in t]
        assert keys == sorted(keys), "rows inside a file are ordered by location then date"
        bounds.append((keys[0][0], keys[-1][0]))
    # A lookup of one location only touches files whose location range holds it.
    some = bounds[len(bounds) // 2][0]
    holding = [f for f, (lo, hi) in zip(files, bounds) if lo <= some <= hi]
    actually = [f for f in files if some in set(pq.read_table(f, columns=["location"]).column(0).to_pylist())]
    assert holding == actually and len(holding) <= 2
    found = spark.read.parquet(target).where(f"location = '{some}'").count()
    assert found == src.where(f"location = '{some}'").count()


def test_housing_layout_writes_three_sorted_copies(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    sales = read_table(spark, base, "housing_sales")
    target = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    paths = housing.write_sorted_copies(sales, target, files=3)
    assert set(paths) == {"by_parcel", "by_sale_date", "by_price"}
    for name, path in paths.items():
        copy = housing.read_sales_copy(spark, path)
        assert copy.exceptAll(sales).count() == 0 and sales.exceptAll(copy).count() == 0
    months = [d for d in os.listdir(paths["by_sale_date"]) if d.startswith("sale_month=")]
    assert len(months) > 1
    one = sorted(months)[1].split("=", 1)[1]
    hit = spark.read.parquet(paths["by_sale_date"]).where(f"sale_month = '{one}'")
    # Directory pruning: the month filter is applied to folders, not rows.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        hit.explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(sale_month" in out.getvalue() and one in out.getvalue()
    assert hit.count() > 0
    for f in glob.glob(os.path.join(paths["by_sale_date"], f"sale_month={one}", "*.parquet")):
        days = pq.read_table(f, columns=["sale_day"]).column(0).to_pylist()
        assert days and days == sorted(days)
    for f in _files(paths["by_price"]):
        prices = pq.read_table(f, columns=["sale_price"]).column(0).to_pylist()
        assert prices == sorted(prices, key=lambda p: (p is not None, p))
    for f in _files(paths["by_parcel"]):
        parcels = pq.read_table(f, columns=["parcel_id"]).column(0).to_pylist()
        assert parcels == sorted(parcels)
    lows = [pq.read_table(f, columns=["parcel_id"]).column(0).to_pylist()[0] for f in _files(paths["by_parcel"])]
    assert lows == sorted(lows), "files cover increasing parcel ranges"
    # Price files cover disjoint, increasing ranges, so a price range lookup skips the others.
    spans = []
    for f in _files(paths["by_price"]):
        prices = [p for p in pq.read_table(f, columns=["sale_price"]).column(0).to_pylist() if p is not None]
        if prices:
            spans.append((prices[0], prices[-1]))
    spans.sort()
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_housing_clean_writes_table_and_outlier_report(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    target = tempfile.mkdtemp(prefix="clean-", dir="/tmp")
    cleaned = housing.clean(read_table(spark, base, "housing_sales"), target)
    report = spark.read.parquet(f"{target}/outliers")
    assert cleaned.count() == spark.read.parquet(f"{target}/cleaned").count()
    assert "sale_date_converted" in cleaned.columns and "property_address" not in cleaned.columns
    assert "owner_address" in report.columns
    # Outliers are reported from the kept sales, never removed from them.
    assert report.join(cleaned, "unique_id", "left_anti").count() == 0
