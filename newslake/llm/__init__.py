"""Preparing text for training language models.

Extraction, deduplication, decontamination, scanning, tokenising and archiving
of documents at corpus scale. Code that runs inside Python tasks is shipped
with the tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
