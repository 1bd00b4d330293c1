"""Make a module's Python functions travel with the tasks that call them.

Pandas UDFs and grouped-map functions are pickled and run in Python workers. Pickled
by value, they need no copy of this package on the executors' import path.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_with_tasks(module: ModuleType) -> None:
    cloudpickle.register_pickle_by_value(module)
