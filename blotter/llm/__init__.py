"""Operators that turn a web crawl into training data for language models.

Input documents have `doc_id` and `text` columns. Each module documents how its operator handles
nulls, empty strings and duplicate rows. Extra columns never cause conflicts: they are dropped or
passed through, and an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
