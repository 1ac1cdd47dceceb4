"""Training-data operators over web documents.

Extraction, language, quality, near and exact duplicates, benchmark leaks and
token counts, each as a DataFrame -> DataFrame function.  ``jobs`` applies them
to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Executors get the per-text helpers with the task, so they need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
