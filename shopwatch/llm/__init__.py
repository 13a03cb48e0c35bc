"""Operators that turn a corpus of documents into training data for language models.

The rest of shopwatch does not depend on this package. Documents are rows with ``doc_id`` and
``text``. Operators that return their input rows pass all other columns through, except that an
input column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
