"""Operators that prepare a text corpus for training language models.

Inputs must have ``doc_id`` and ``text`` columns; some operators also need ``lang`` or ``source``. Unless documented
otherwise, an operator returns one row per input row, treats null text as empty, returns an empty result for empty
input, and passes other columns through. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
# A class is serialized with all its methods, so executor-side classes are kept separate from those that build plans.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
