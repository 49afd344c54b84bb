"""Operators that turn a text corpus into training data for language models.

The rest of the library does not depend on this package. Its code is pickled by value and shipped
with each task, so executors need the third-party dependencies but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
