"""sheetlake: monthly spreadsheet report deliveries turned into clean, typed, partitioned tables.

The few steps that run Python on executors (archive expansion, workbook
decoding, per-sheet scans) are defined in this package. Registering it for
pickling by value makes those functions travel inside the task closures, so
executors need no copy of the package on their path.
"""

from __future__ import annotations

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__version__ = "0.1.0"
