"""Prepare a text corpus for training language models: filter, deduplicate, pseudonymise, tokenise, shard, archive.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text`` column. Other columns
may have any name and are passed through or ignored. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
