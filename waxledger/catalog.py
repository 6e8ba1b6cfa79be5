"""Discover reports and dry runs: public functions that require only a session and a location."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from waxledger import models, plans, streaming

Report = Callable[..., DataFrame]


def discover_reports() -> dict[str, Report]:
    modules = (
        import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    reports = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_report)
    }
    return dict(sorted(reports.items()))


def _is_report(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "location"]
        and signature.return_annotation == "DataFrame"
    )
