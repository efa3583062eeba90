"""LLM training data preparation: extraction, filtering, deduplication, mixing and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text`` column. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
