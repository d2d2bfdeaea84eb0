"""Registry of all shop jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from strongroom.shop import (
    checks,
    dimensions,
    facts,
    graphs,
    histories,
    hubs,
    marts,
    models,
    satellites,
    stages,
    streams,
    views,
    warehouses,
)

_LOAD_MODULES = (
    stages,
    histories,
    hubs,
    satellites,
    dimensions,
    facts,
    warehouses,
    models,
    streams,
)
_READ_MODULES = (views, marts, graphs, checks)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_LOAD_MODULES, *_READ_MODULES)
    for name, function in getmembers(module, isfunction)
    if list(signature(function).parameters)[:2] == ["spark", "landing_dir"]
}


def accepts_option(job_name: str, option: str) -> bool:
    """Return whether a job accepts an option, such as `warehouse_dir` if it writes tables or `inbox` if it streams."""
    return option in signature(JOBS[job_name]).parameters
