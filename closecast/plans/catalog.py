"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closecast.plans import (
    bars,
    datasets,
    drills,
    history,
    indicators,
    messages,
    monitoring,
    replays,
    scoring,
    training,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        bars,
        history,
        indicators,
        datasets,
        training,
        messages,
        scoring,
        replays,
        drills,
        monitoring,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_summary(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def stores_output(name: str) -> bool:
    """Return whether the job takes an ``output`` folder."""
    return "output" in inspect.signature(JOBS[name]).parameters
