"""Registry of batch and streaming jobs by name. Every public function defined in a job module is a job."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staycast.plans import (
    capacity,
    cohorts,
    forecasts,
    loading,
    medications,
    preparation,
    quality,
    readings,
    stays,
    study,
    upkeep,
    validation,
)
from staycast.streaming import admissions as admission_streams
from staycast.streaming import medications as medication_streams
from staycast.streaming import readings as reading_streams

_MODULES = (
    loading,
    quality,
    stays,
    medications,
    readings,
    capacity,
    cohorts,
    upkeep,
    preparation,
    study,
    validation,
    forecasts,
    medication_streams,
    reading_streams,
    admission_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
