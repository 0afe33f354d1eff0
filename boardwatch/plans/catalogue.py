"""Discover the built-in queries by name and register the main ones as SQL temp views."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boardwatch import plans
from boardwatch.plans import buzz, rates
from boardwatch.rules import BuzzRule
from boardwatch.sources.inputs import BUZZ_LEDGER


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            is_public_definition = (
                function.__module__ == module.name != __name__ and name[0] != "_"
            )
            if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def register_views(
    spark: SparkSession, data_dir: str, as_of: datetime, rule: BuzzRule = BuzzRule()
) -> None:
    """Register the temp views ``history``, ``ledger``, ``counter_rates`` and ``buzz_today``."""
    rates.history_scan(spark, data_dir)
    BUZZ_LEDGER.read(spark, data_dir).createOrReplaceTempView("ledger")
    rates.counter_rates(spark, data_dir)
    buzz.buzz_today(spark, data_dir, as_of, rule)
