"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns and read no others unless documented,
so additional columns may have any name. Rows that share a ``doc_id`` are treated as duplicates of
one document, so different texts need different ids. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle the task helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
