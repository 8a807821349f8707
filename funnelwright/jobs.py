"""Job discovery. A job is a public function whose first two parameters are `spark` and `source`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "quality",
    "reports",
    "experiments",
    "attribution",
    "behaviour",
    "revenue",
    "sketches",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_jobs_in_area(area: str) -> dict[str, Job]:
    """Return the jobs in one subpackage, keyed by name."""
    package = import_module(f"{__package__}.{area}")
    jobs = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in vars(import_module(module_info.name)).items():
            if inspect.isfunction(function) and function.__module__ == module_info.name:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = function
    return {name: job for name, job in jobs.items() if not name.startswith("_")}


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_jobs_in_area(area).items()}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
