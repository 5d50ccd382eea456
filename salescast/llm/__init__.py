"""Operators that turn a raw text corpus into training data for a language model.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also read ``source`` or ``lang``.
Extra columns never cause name collisions: reports omit them and filters pass them through.
``jobs`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
