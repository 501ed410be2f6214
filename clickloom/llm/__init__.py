"""Operators that prepare a text corpus for training a language model.

All operators take DataFrames with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A document is a distinct (`doc_id`, `text`) pair, so IDs may be duplicated or null.
- Operators read only the columns they specify and ignore all others, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
