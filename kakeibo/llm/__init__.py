"""Corpus preparation for language-model training: extraction, cleaning, de-duplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
