"""A star-schema warehouse of song plays, loaded from JSON feeds with PySpark."""

import sys

from pyspark import cloudpickle

from playmart.settings import Settings
from playmart.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
