"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Operators read only their documented columns, so other columns can have any name. Empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
