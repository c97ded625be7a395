"""Training-data preparation over whole corpora: filter, deduplicate, decontaminate, mix, shard, score, extract."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
