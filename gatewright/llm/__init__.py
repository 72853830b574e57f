"""Prepare a text corpus for model training: filtering, deduplication, scrubbing and layout.

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
