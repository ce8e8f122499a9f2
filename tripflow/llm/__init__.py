"""Operators that turn a raw text corpus into training data for language models.

- ``warc``: web archive parsing and recovery of corrupt archives
- ``language``: language identification from text, markup, URL and host
- ``quality_rules`` and ``quality_network``: two learned quality filters
- ``pii``: detection of personal data and identifying terms
- ``line_dedup``, ``simhash`` and ``minhash``: duplicate lines and near-duplicate documents
- ``mixing`` and ``packing``: source weights and fixed-size token windows
- ``queries``: each operator applied to a directory of tables

Documents are rows with an integer ``doc_id`` and a ``text`` column. Task code is pickled by value,
so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
