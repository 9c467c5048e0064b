"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of documents; ``jobs`` applies
them to stored tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Column functions carry their code along, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
