"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Spark partitions and shuffles the
data, and each task processes its partition with NumPy and Arrow.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
