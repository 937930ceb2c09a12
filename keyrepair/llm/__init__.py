"""Prepare a text corpus for language model training.

Unless documented otherwise, every operator takes documents with an integer ``doc_id`` and a
``text`` column, and handles edge cases as follows:

* Null text is treated as an empty string. Text is processed in full, whatever its length.
* A row with a null or duplicate ``doc_id`` is processed like any other document.
* Extra columns never affect the result. A column that an operator adds overwrites any input
  column with the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
