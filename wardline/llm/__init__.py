"""Prepare text corpora for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. Most scan it more
than once, so pass a stored or staged table. They share these conventions:

- Null text is treated as empty, and texts are never truncated.
- Every input row gets a result, including duplicate rows and rows with duplicate or null ids.
  When choosing the smallest id, nulls sort last.
- Empty input produces an empty result with the usual schema.
- Extra input columns are ignored or passed through, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
