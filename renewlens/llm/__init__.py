"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text` columns. Other columns are ignored regardless of name,
and operators that return documents pass them through unchanged. Rows with the same ID but different
text are distinct documents. Text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
