"""Text corpus preparation for language-model training: filtering, deduplication, scanning and mixing.

Operators read only the specified columns, so other columns may have any name.
Several evaluate their input more than once, so pass a materialised table or a deterministic DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
