"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- rows with null or duplicate IDs are processed like any other document;
- empty input produces an empty result with the usual schema;
- other columns pass through, but a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
