"""The published view follows its sources; the staging table stays fixed."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tablewright.plans import covid
from tablewright.sources import read_table, table_path


def _copy_as_folders(src_base: str) -> str:
    base = tempfile.mkdtemp(prefix="view-", dir="/tmp")
    for t in ("covid_deaths", "covid_vaccinations"):
        os.makedirs(os.path.join(base, f"{t}.parquet"))
        pq.write_table(pq.read_table(os.path.join(src_base, f"{t}.parquet")),
                       os.path.join(base, f"{t}.parquet", "part-0.parquet"))
    return base


def _add_location(base: str, src_base: str, name: str) -> None:
    """Append the rows of one existing country under a new, made-up location name."""
    for t in ("covid_deaths", "covid_vaccinations"):
        data = pq.read_table(os.path.join(src_base, f"{t}.parquet"))
        first = data.filter(pc.is_valid(data.column("continent"))).column("location")[0].as_py()
        rows = data.filter(pc.equal(data.column("location"), first))
        rows = rows.set_column(rows.schema.get_field_index("location"), "location",
                               pa.array([name] * rows.num_rows, pa.string()))
        pq.write_table(rows, os.path.join(base, f"{t}.parquet", "part-1.parquet"))


def test_view_follows_sources_and_stage_does_not(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    base = _copy_as_folders(src)
    deaths = covid.parquet_relation(table_path(base, "covid_deaths"))
    vacc = covid.parquet_relation(table_path(base, "covid_vaccinations"))
    view = covid.publish_vaccination_view(spark, deaths, vacc, "vaccination_view_test")
    before = view.count()
    stage_root = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    staged = covid.stage_vaccinations(read_table(spark, base, "covid_deaths"),
                                      read_table(spark, base, "covid_vaccinations"), stage_root)
    staged_before = staged.count()
    assert before > 0 and staged_before >= before

    _add_location(base, src, "Made-up Land")
    after = spark.table("vaccination_view_test")
    assert after.count() > before
    assert after.where("location = 'Made-up Land'").count() > 0
    assert staged.count() == staged_before

    # Rebuilding the stage replaces it for readers; the new version sees the new rows.
    rebuilt = covid.stage_vaccinations(read_table(spark, base, "covid_deaths"),
                                       read_table(spark, base, "covid_vaccinations"), stage_root)
    assert rebuilt.count() > staged_before
    # The view name can be published again, replacing the earlier one.
    again = covid.publish_vaccination_view(spark, deaths, vacc, "vaccination_view_test")
    assert again.count() == after.count()
