"""Finding the warehouse's jobs, and the plain SQL that states their results.

A job is a public function whose first two parameters are ``spark`` and ``source_dir``.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "extracts",
    "incremental",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
    "synthetic",
)


@cache
def jobs() -> dict[str, Job]:
    """All jobs by name."""
    found = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            parameters = list(inspect.signature(function).parameters)
            if is_public and parameters[:2] == ["spark", "source_dir"]:
                found[name] = function
    return found


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(entry.name)


def load_reference_sql(job: Job) -> str | None:
    """DuckDB SQL over the raw tables that gives the job's result; None where SQL can't state it.

    It lies in ``sql/<job>.sql`` beside the job's module. It may use the ``shared_views``, and a
    neighbouring statement as ``${name}``.
    """
    package = job.__module__.rpartition(".")[0]
    folder = resources.files(package) / "sql" if package else None
    if folder is None or not (folder / f"{job.__name__}.sql").is_file():
        return None

    def statement(name: str) -> str:
        text = (folder / f"{name}.sql").read_text("utf-8")
        return (
            "(\n" + re.sub(r"\$\{(\w+)\}", lambda used: statement(used[1]), text) + ")"
        )

    return f"{shared_views()}SELECT * FROM {statement(job.__name__)}"


def shared_views() -> str:
    """The ``WITH`` clause that states the shared business rules."""
    return (resources.files("starmart.plans") / "sql" / "shared_views.sql").read_text(
        "utf-8"
    )
