"""Operators for preparing text corpora: filtering, deduplication, labelling, sharding, packing.

Code that runs on executors is shipped inside each task (pickled by value), so executors need
numpy and pyarrow, and the tokenizers and xxhash packages for the operators that use them, but
no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
