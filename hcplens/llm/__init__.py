"""Text corpus preparation for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
share the conventions below; each operator's docstring explains how these affect its output.

- Texts are processed in full, so task memory is proportional to the longest text.
- Null text is treated as an empty string.
- ``doc_id`` may be null or duplicated. Documents are identified by id and text together.
- Other columns are never modified, whatever their names. Reporting operators omit them, and
  filtering operators pass them through unchanged.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
