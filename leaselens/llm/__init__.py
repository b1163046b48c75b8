"""Text-corpus jobs for building training data: scoring, deduplication, scans, mixing and packing.

Each module holds one operator with its general interface and one job
function of ``(spark, tables_dir)`` that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so that executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
