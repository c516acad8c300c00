"""Operators that turn a raw text corpus into language-model training data. See README.md in this directory."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed. Task closures must
# therefore not reference anything in the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
