"""Text preprocessing for language model training: filtering, deduplication, decontamination and packing.

Operators take a DataFrame of documents with a ``text`` column and, where documents are compared, a BIGINT
``doc_id``. Unless documented otherwise, they follow these rules:

- Each input row yields one output row with all its columns. Result columns overwrite columns of the same name.
- Null text is treated as an empty string. Empty input yields empty output.
- A document is identified by ``doc_id`` and ``text``. Duplicate rows count as one document and get the same result.

See README.md in this package for the algorithms.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels and models by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
