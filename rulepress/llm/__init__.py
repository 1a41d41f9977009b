"""Operators that prepare text corpora for language model training.

They take DataFrames of documents, ``(doc_id, text, ...)``, and read only the columns they
reference, so other columns can have any name. Null text is treated as empty, and an empty input
produces an empty result. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
