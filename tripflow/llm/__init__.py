"""Operators that turn raw text, chats and vectors into training data for language models.

Text operators take a DataFrame with a `text` column, plus `doc_id` where order matters. They return its rows with
result columns added. Existing columns pass through, unless a result column of the same name replaces them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
