"""Operators that turn crawled pages and documents into training data.

Each module holds one operator with its own interface and, at its end, the job
that applies it to the whole table of a data folder.

Python functions of this subpackage travel to the executors with their code, so only
the machine that starts a job needs the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
