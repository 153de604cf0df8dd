"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. ``corpus`` defines their
shared edge-case handling, and ``queries`` runs the operators on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need numpy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
