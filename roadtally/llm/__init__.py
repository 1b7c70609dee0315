"""Operators that prepare text for training language models.

Operators read the `doc_id` and `text` columns unless documented otherwise. Those that add columns
overwrite any existing column of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
