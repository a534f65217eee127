"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripweave import plans


def jobs_by_topic() -> dict[str, dict[str, Callable[..., DataFrame]]]:
    """Return the public functions of each topic's `jobs` module, in definition order."""
    topics = [
        package.name
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    ]
    modules = {
        topic: importlib.import_module(f"{plans.__name__}.{topic}.jobs")
        for topic in topics
    }
    return {
        topic: {
            name: job
            for name, job in vars(module).items()
            if inspect.isfunction(job)
            and job.__module__ == module.__name__
            and not name.startswith("_")
        }
        for topic, module in modules.items()
    }


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job for jobs in jobs_by_topic().values() for name, job in jobs.items()
    }
