"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on DataFrames of documents, vectors
or pages; `jobs` applies them to a folder of tables. Nothing outside this
subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the tasks, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
