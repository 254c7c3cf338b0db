"""Plan shapes that keep the jobs cheap at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re

from tablewright.plans import covid, films, flights, housing


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*?)>", text)


def test_latest_report_is_limited_before_the_shuffle(spark, data_dir):
    text = plan(covid.covid_peak_deaths(spark, os.path.join(data_dir, "sf0.001")))
    lines = text.split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    # Lower in the tree runs earlier: one group limit sits below (before) the exchange.
    assert len(limits) >= 2 and max(limits) > min(exchanges)


def test_scans_read_only_needed_columns(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    schemas = read_schemas(plan(covid.covid_percent_vaccinated(spark, base)))
    assert schemas and all("total_deaths" not in s and "people_vaccinated" not in s for s in schemas)
    schemas = read_schemas(plan(films.films_customer_totals(spark, base)))
    assert any(s == "payment_id:bigint,customer_id:bigint,amount:decimal(18,2)" for s in schemas)


def test_day_filters_reach_the_scan(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    text = plan(films.films_customers_paid_on(spark, base))
    assert "GreaterThanOrEqual(payment_date,2020-01-25T00:00)" in text
    assert "LessThan(payment_date,2020-01-26T00:00)" in text
    text = plan(films.films_rentals_on_day(spark, base))
    assert "GreaterThanOrEqual(rental_date,2020-01-01T00:00)" in text


def test_fact_tables_are_aggregated_before_joins(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    top = plan(films.films_most_rented(spark, base)).split("\n\n")[0]
    # The rental scan is aggregated (per copy) before its first join.
    lines = top.splitlines()
    scan = max(i for i, line in enumerate(lines) if "Scan parquet" in line)
    above = [line for line in lines[:scan] if line.strip()]
    first_join = max(i for i, line in enumerate(above) if "Join" in line)
    assert any("HashAggregate" in line for line in above[first_join + 1:])
    top = plan(flights.flights_occupancy(spark, base)).split("\n\n")[0]
    assert top.count("HashAggregate") >= 2


def test_duplicate_numbering_uses_a_range_sort_not_a_key_window(spark, data_dir):
    text = plan(housing.housing_find_duplicates(spark, os.path.join(data_dir, "sf0.001")))
    # The range sort ran when its tagged rows were checkpointed; the plan reads those rows.
    assert "ExistingRDD" in text
    windows = [b for b in text.split("\n\n") if re.match(r"\(\d+\) Window", b.strip())]
    # The only windows run over one row per sort partition, never over a duplicate group.
    assert windows and all("Input [2]: [__part" in b for b in windows)


def test_comparable_sales_never_broadcast_what_each_sale_asks(spark, data_dir):
    text = plan(housing.housing_comparable_sales(spark, os.path.join(data_dir, "sf0.001")))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_comparable_sales_shuffle_each_bound_once(spark, data_dir):
    text = plan(housing.housing_comparable_sales(spark, os.path.join(data_dir, "sf0.001")))
    # Bounds meet the sales in ranges of values; they are not sent on to single values.
    assert "hashpartitioning(__key" in text and not re.search(r"hashpartitioning\([^)]*\bvalue", text)


def test_stock_outs_shuffle_changes_by_range_only(spark, data_dir):
    text = plan(films.films_stock_outs(spark, os.path.join(data_dir, "sf0.001")))
    # Changes are merged and counted on where they lie: neither sent to single moments nor gathered by film.
    assert "REPARTITION_BY_COL" in text and not re.search(r"hashpartitioning\([^)]*\bat#", text)
    assert not re.search(r"windowspecdefinition\(store_id", text)
