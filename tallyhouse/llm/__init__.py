"""Operators that turn a corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as an empty string, and texts are always processed in full.
- Operators that add columns overwrite input columns of the same name and preserve all others.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
