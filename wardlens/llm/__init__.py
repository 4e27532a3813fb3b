"""Prepare text corpora for language-model training: extract, filter, deduplicate and tokenize.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents are DataFrames with ``doc_id`` and ``text``; pages are DataFrames with ``url`` and ``html``.
- Null text is treated as an empty string. Text is never truncated.
- An operator that adds columns preserves all rows, including duplicates, and all other columns. An
  existing column with the same name as an added one is replaced.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
