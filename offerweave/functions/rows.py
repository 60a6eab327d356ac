"""Control over how often a costly expression runs for each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(value: Column) -> Column:
    """``value`` as a column that later filters read as it is.

    Spark moves a filter below the projection that it follows and writes the projected expressions out
    in it, once for each mention, so a filter on a parsed field would parse the line many times over.
    It does not move filters below an explode, and that of a one-element array keeps every row.
    """
    return F.explode(F.array(value))
