"""Shipping Python code that runs inside tasks.

Functions handed to ``mapInArrow`` are pickled by reference to their module,
which executors would then have to import. Registering the module for
pickling by value sends the code with the task instead, so executors need
no copy of this package. Only self-contained modules (standard library,
numpy, pandas, pyarrow) are registered.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
