"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Nothing else in basketloom imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
