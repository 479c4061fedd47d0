"""Preparing text corpora for language-model training, as Spark jobs.

Functions of this package run in executor Python workers, which need not have
it installed: their code travels with each task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
