"""Catalog of jobs that run on a directory of tables, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import models, plans, streaming

TableJob = Callable[..., DataFrame]


def table_jobs() -> dict[str, TableJob]:
    """Find public functions in the job packages whose first parameters are ``spark, data_dir``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
