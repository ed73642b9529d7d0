"""Prepare text corpora for language-model training.

Operators take a DataFrame with a ``text`` column. Unless documented otherwise, they return every
input row, including duplicates, with result columns added. A result column overwrites an input
column of the same name, all other columns pass through unchanged, and empty input produces empty
output. Texts are never truncated; a task's memory usage grows only with the longest text.

Code that runs inside tasks is pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
