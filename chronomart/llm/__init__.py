"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this subpackage. Its code is pickled by value and shipped with each task, so
executors need the third-party dependencies installed but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
