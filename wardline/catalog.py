"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.plans import (
    audits,
    cohort,
    comparisons,
    diagnoses,
    followup,
    hospitalizations,
    regression,
    reports,
    run_all,
    scores,
    sharing,
    studies,
    survival,
    treatments,
    updates,
)
from wardline.streaming import jobs as streams

_MODULES = (
    cohort,
    hospitalizations,
    diagnoses,
    treatments,
    scores,
    followup,
    reports,
    survival,
    studies,
    comparisons,
    regression,
    sharing,
    audits,
    updates,
    run_all,
    streams,
)

# A job is a function defined in (not imported into) one of these modules whose positional parameters are
# exactly (spark, data_dir). It may also take keyword-only options.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
}
