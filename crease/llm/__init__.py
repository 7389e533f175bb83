"""Operations for preparing large text corpora: cleaning, matching, scanning, scoring and packing documents."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the job that uses them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
