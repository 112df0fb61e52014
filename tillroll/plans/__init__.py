"""Predefined pipelines (plans) that run against a data directory.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the tables listed
in :mod:`tillroll.sources.tables`. Plans that write output also take ``out_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``, and return the data read back from it.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans (the public functions of this package's modules), keyed by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(__path__) if not info.ispkg
    )
    modules = (importlib.import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
