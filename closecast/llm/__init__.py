"""Text corpus preprocessing for language model training.

Operators take DataFrames with the schemas in :data:`closecast.llm.tables.TABLE_SCHEMAS`. Unless documented otherwise,
null text is treated as empty, each input row produces its own result, and empty input produces empty output. Output
columns overwrite input columns with the same name; all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
