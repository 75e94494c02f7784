"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or web pages; the
functions of ``queries`` apply them to a data folder.  Python code runs inside
Spark tasks over Arrow batches and is sent to the executors with each job, so
they need NumPy, pandas, xxhash and tokenizers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
