"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so only the
# machine that starts a job needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
