"""Text corpus preparation for language model training. See README.md in this directory for an overview.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, PyArrow and the tokenizer libraries, but not stockwright itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
