"""Text corpus preprocessing for LLM training. The rest of the library does not depend on this package.

Operators read only the columns they specify, so other columns can have any name. Reporting
operators return one row per input row. Filtering operators preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
