"""Corpus preparation for language model training: filtering, deduplication, scoring, mixing and sharding.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
