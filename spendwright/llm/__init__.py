"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Document operators take a DataFrame with an
integer ``doc_id`` column and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Rows with a null id are ignored, since no result could reference them.
- Rows are deduplicated by id, keeping the row with the maximum text value.
- Other columns are never read, regardless of their names.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir`` so that they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
