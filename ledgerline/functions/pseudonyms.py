"""Keys that stand for customers without telling who they are.

The module is registered with PySpark's cloudpickle to travel by value, so
executors need no copy of this package installed.
"""

from __future__ import annotations

import hmac
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(column: str, secret: str) -> Column:
    """A 64-digit key per value: equal for equal values under one secret, NULL for NULL.

    It is an HMAC-SHA256, which can't be computed from a value without the secret.
    The secret goes to the tasks with the function's code. A built-in expression
    would show it in query plans and event logs.
    """
    def digests(values: pd.Series) -> pd.Series:
        return values.map(lambda value: hmac.digest(secret.encode(), value.encode(), "sha256").hex(), na_action="ignore")

    return F.pandas_udf(digests, "string")(F.col(column).cast("string"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
