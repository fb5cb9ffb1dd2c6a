"""Discovery of jobs that run on a directory of standard tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tapewatch import plans, streaming

_SIGNATURES = (["spark", "data_dir"], ["spark", "data_dir", "output"])


def discover_standard_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in ``plans`` and ``streaming``, keyed by name.

    A job is a public function that takes ``(spark, data_dir[, output])`` and returns a DataFrame.
    """
    jobs = {}
    for package in (plans, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            if module_info.name.endswith("_sql"):
                continue
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                is_job = (
                    list(signature.parameters) in _SIGNATURES
                    and signature.return_annotation is DataFrame
                )
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
