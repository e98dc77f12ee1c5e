"""Training-data preparation for language models: sharding, tokenising, filtering, deduplicating, packing.

Every operator takes and returns DataFrames and keeps its own general interface; ``queries`` holds
ready-made jobs over a folder of tables. Python code that runs inside Spark tasks is shipped by
value, so executors need PySpark, pyarrow and numpy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
