"""Operators that prepare text for training language models.

Each takes DataFrames and column names and returns DataFrames.  The functions
that take ``(spark, data_dir)`` run an operator over the stored ``documents``.
"""

import sys

from churnwise.session import ship_by_value

ship_by_value(sys.modules[__name__])
