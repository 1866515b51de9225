"""Operators that prepare text for language-model training.

Each module holds one operator; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so the executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
