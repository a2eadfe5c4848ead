"""Operators that turn raw text into a training corpus for language models.

Per-document operators are column functions, so they need no shuffle and leave other columns
unchanged. Cross-document operators take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
