"""Prepare text for training language models: filter, deduplicate, redact, mix and tokenize it.

Nothing else in the library depends on this package. Its operators select only the columns they
need, so extra input columns never cause name collisions. An empty input produces an empty
result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
