"""Operators that prepare text, chat and embedding tables for language-model training.

Each module holds one operator as functions over DataFrames; ``queries`` applies them to
whole tables. The Python that runs inside tasks is pickled by value, so executors need no
copy of this package.
"""

import sys

from pipeworks.functions.shipping import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
