"""Job discovery for the command-line interface."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from riskloom import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions of every ``jobs`` module, keyed by name, in package order."""
    plan_modules = iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [
        *(package.name for package in plan_modules if package.ispkg),
        streaming.__name__,
    ]
    jobs = {}
    for module in (import_module(f"{package}.jobs") for package in packages):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs
