"""Preparing text corpora for training: de-duplication, filters, scans and mixing.

Each module holds one operator with a general interface (DataFrames and
parameters in, DataFrames out) and a ``*_job(spark, tables_dir)`` function that
runs it over the corpus tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage that run on executors are sent there with their
# code: executors need its dependencies, but no copy of the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
