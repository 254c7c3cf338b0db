"""All jobs of the package by name: every function ``job(spark, base)`` of the workload modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import covid, films, flights, housing
from tablewright.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]
MODULES = (covid, housing, films, flights, streams)


def jobs() -> dict[str, Job]:
    """Job name -> function, for every public ``(spark, base)`` function of the workload modules."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(fn).parameters) == ["spark", "base"]:
                out[name] = fn
    return dict(sorted(out.items()))


def describe(name: str) -> str:
    """First docstring line of the DataFrame-level function behind a job."""
    fn = jobs()[name]
    mod = inspect.getmodule(fn)
    body = inspect.getsource(fn)
    for other, target in inspect.getmembers(mod, inspect.isfunction):
        if other != name and f"{other}(" in body and target.__doc__ and target.__module__ == mod.__name__:
            return inspect.getdoc(target).split("\n\n")[0].replace("\n", " ")
    return (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
