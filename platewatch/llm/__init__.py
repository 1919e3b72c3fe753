"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
- Text is never truncated, regardless of length.
- Each input row produces its own result, including duplicates. Empty input produces no rows.
- An output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
