"""Registry of the library's entry points, keyed by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = ("jobs", "models", "plans", "sources", "streaming")


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only ``(spark, data_dir)`` and return a DataFrame."""
    registry = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and _is_entry_point(function):
                registry[name] = function
    return dict(sorted(registry.items()))


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_entry_point(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.VAR_KEYWORD
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
