"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface; ``queries`` applies them to a folder of
parquet tables. Functions that run inside tasks travel with the job, so the workers need NumPy and
Arrow but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
