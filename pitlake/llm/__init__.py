"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

Operators read ``doc_id`` and ``text`` and return one row per input row, even for duplicate rows or null ids.
Other columns are ignored regardless of name, and filters pass them through unchanged. Empty input produces
empty output, and texts are never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
