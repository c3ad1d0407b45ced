"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with ``doc_id bigint`` and ``text string``. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or non-unique. Rows with the same ID and text are duplicates of one
  document: all of them are returned, with the same result.
- Other columns are never read, regardless of their names. Operators that pass input columns
  through overwrite any that share a name with a result column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
