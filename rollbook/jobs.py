"""Job discovery. A job is a function that builds a DataFrame from a source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "entities",
    "people",
    "ingest",
    "requests",
    "relations",
    "reports",
    "quality",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job takes (spark, source_dir) plus any optional arguments."""
    jobs = {}
    for package in (import_module(f"rollbook.{name}") for name in _JOB_PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module_info.name), _is_job)
            jobs |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs


def has_parameter(job: Job, parameter: str) -> bool:
    """Check whether `job` accepts `parameter`, e.g. `output_dir` for jobs that publish tables."""
    return parameter in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
