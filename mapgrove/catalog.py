"""Registry of the jobs that run on a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mapgrove.plans import (
    binary_training,
    boundaries,
    counties,
    digit_training,
    digits,
    extraction,
    facilities,
    features,
    generated,
    geometries,
    history,
    ingest,
    maps,
    readings,
    roads,
    saved_models,
    tag_profiles,
)
from mapgrove.streaming import digit_scoring, edits, temperatures

_MODULES = (
    *(
        extraction,
        ingest,
        tag_profiles,
        boundaries,
        maps,
        counties,
        geometries,
        facilities,
        roads,
        history,
    ),
    *(readings, generated),
    *(features, saved_models, binary_training, digits, digit_training),
    *(edits, temperatures, digit_scoring),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
