"""Operators that turn crawled pages and documents into training data for language models.

All operators handle edge cases the same way; each module documents the effect on its own output:

- Null text is treated as an empty string. A null ID or source is treated as a regular value.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document and get the same result.
  Rows that share only the ID are distinct documents.
- A report has one row per input row and only its own columns. A filter passes all input columns
  through, regardless of their names. Empty input produces empty output with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the task code of all modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
