"""Corpus preparation for language model training: extraction, filtering, deduplication, scoring and mixing.

Documents are rows with an integer `doc_id` and a `text`; pages have a `page_id`, a `url` and an `html`. Operators
that add columns overwrite input columns with the same names and pass all other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
