"""Operators that prepare text corpora for training language models.

All operators process whole texts of any length, return no rows for an empty table, and do not
modify unrelated columns, regardless of their names. Each documents how it handles nulls, empty
texts, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
