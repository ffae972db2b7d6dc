"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a DataFrame interface and a ``run_*(spark, data_dir)``
job that applies it to a whole table. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks carry their code along, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
