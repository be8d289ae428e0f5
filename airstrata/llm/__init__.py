"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text`, or a text column, and process
each text without truncation. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
