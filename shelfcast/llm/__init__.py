"""Text preprocessing for language-model training: scanning, filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
