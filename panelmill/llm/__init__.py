"""Operators that prepare text, conversations and embeddings as training data for language models.

Text operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Operators that return documents preserve
all other columns, but overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
