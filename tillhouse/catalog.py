"""Job discovery. Any public function in the job packages that takes `(spark, data_dir, ...)` can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "streaming", "audits", "reports", "learning")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for package in (import_module(f"tillhouse.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name)).items()
            jobs |= {
                name: job
                for name, job in members
                if _is_job(name, job) and job.__module__ == module.name
            }
    return jobs


def _is_job(name: str, value: object) -> bool:
    is_public = inspect.isfunction(value) and not name.startswith("_")
    return is_public and list(inspect.signature(value).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
