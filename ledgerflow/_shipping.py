"""Ship modules whose functions run in Python workers.

Functions used by pandas UDFs and ``mapInPandas`` are pickled by value, so
executors run them without the package being installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
