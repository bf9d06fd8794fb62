"""Discovery of the sales mart's named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from chronomart import plans

Query = Callable[..., DataFrame]


def discover_named_queries() -> dict[str, Query]:
    """Find public functions in `plans` subpackages that require only `spark` and `data_dir` and return a DataFrame."""
    module_names = (
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    modules = [
        module
        for module in map(importlib.import_module, module_names)
        if module.__package__ != plans.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
