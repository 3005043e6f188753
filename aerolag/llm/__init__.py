"""Operators that prepare large text and vector collections for language-model training.

Each module holds one operator with its own general interface and, below it, the job
that applies the operator to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need PySpark,
# pandas, pyarrow, numpy, tokenizers and sentencepiece, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
