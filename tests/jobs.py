"""Jobs of the library paired with their SQL, found by naming convention."""

from __future__ import annotations

import inspect

from tablewright.catalog import jobs
from tablewright.plans import covid, films, flights, housing

MODULES = {"covid_": covid, "housing_": housing, "films_": films, "flights_": flights}


def all_jobs() -> dict:
    return jobs()


def jobs_with_sql() -> dict:
    """name -> (job, sql) for every job whose module holds ``<JOB>_SQL``."""
    out = {}
    for name, fn in all_jobs().items():
        mod = inspect.getmodule(fn)
        for prefix in MODULES:
            if name.startswith(prefix):
                sql = getattr(mod, name[len(prefix):].upper() + "_SQL", None)
                if sql:
                    out[name] = (fn, sql)
    return out
