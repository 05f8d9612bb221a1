"""Prepare text for language-model training: scoring, deduplication, mixing, packing, sharding.

Operators take a DataFrame with an integer `doc_id` and a string `text`; mixing also needs `source`.
Null text is treated as empty, and documents are always processed in full. Extra columns may have
any name and are ignored or passed through. Output columns replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
