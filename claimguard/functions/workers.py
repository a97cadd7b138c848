"""Python code that runs inside Spark tasks."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Lets Python workers run a module's functions without the package
    installed on the executors: cloudpickle sends that module's functions
    and classes by value with each task."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
