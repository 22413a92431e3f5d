"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column, and
handle edge cases consistently:

* Null text is treated as an empty string, and text is never truncated.
* Every input row gets its own result, even if ``doc_id`` is null or duplicated. Results meant to be
  joined back include a ``doc_key``, which distinguishes texts that share an id.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored regardless of their names. Functions that filter or rewrite documents
  pass them through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
