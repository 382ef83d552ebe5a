"""Job discovery and lookup by name.

A job is a public function in `starloom.plans` or `starloom.streaming` that requires only
``(spark, data_dir)`` and returns a DataFrame. The first line of its docstring is its summary.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs_by_name[name] = member
    return jobs_by_name


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def writes_outputs(job: Job) -> bool:
    """Return whether the job writes its own tables to an ``output_dir``."""
    return "output_dir" in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
