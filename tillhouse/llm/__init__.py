"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- When one id must be selected, null ids rank last.
- Empty input produces an empty result with the usual schema.
- Extra input columns never affect the result. Operators that pass them through overwrite any whose names
  collide with their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
