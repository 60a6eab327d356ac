"""Column expressions for alternatives, probabilities and sentences of uncertain rows.

A sentence is the condition under which an uncertain row exists: a conjunction
of assignments ``var=alt`` of distinct random variables, or true. It is kept as
an array of ``struct<var string, alt int>`` sorted by ``var`` and rendered as
text ``pn1=2&pp1=1``, or ``1`` for true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROBABILITY_TYPE = "decimal(21,20)"


def uniform_probability(cnt: Column) -> Column:
    """1/cnt as DECIMAL(21,20), rounded half up at the 20th decimal."""
    return (F.lit(1).cast(PROBABILITY_TYPE) / cnt.cast("decimal(10,0)")).cast(PROBABILITY_TYPE)


def probability_text(prob: Column) -> Column:
    """A DECIMAL(21,20) probability as plain text with exactly 20 decimals."""
    return prob.cast(PROBABILITY_TYPE).cast("string")


def variable_name(prefix: str, varnum: Column) -> Column:
    return F.concat(F.lit(prefix), varnum.cast("string"))


def alternative_label(var: Column, alt: Column) -> Column:
    """'var=alt', such as 'pn4=2'."""
    return F.concat(var, F.lit("="), alt.cast("string"))


def alternative_definition(var: Column, alt: Column, cnt: Column) -> Column:
    """'var=alt:p' with p = 1/cnt written with 20 decimals."""
    return F.concat(alternative_label(var, alt), F.lit(":"), probability_text(uniform_probability(cnt)))


def assignment(var: Column, alt: Column) -> Column:
    """A one-entry sentence for a value with a variable, or the empty (true) sentence."""
    entry = F.struct(var.alias("var"), alt.cast("int").alias("alt"))
    return F.array_compact(F.array(F.when(var.isNotNull(), entry)))


def conjoin(*sentences: Column) -> Column:
    """AND of sentences: the sorted union of their entries. A NULL side is skipped."""
    parts = [F.coalesce(s, F.array().cast("array<struct<var:string,alt:int>>")) for s in sentences]
    return F.array_sort(F.flatten(F.array(*parts)))


def sentence_text(sentence: Column) -> Column:
    """Render a sentence: entries joined by '&', or '1' when it is true."""
    rendered = F.array_join(F.transform(sentence, lambda e: alternative_label(e["var"], e["alt"])), "&")
    return F.when(F.size(sentence) == 0, F.lit("1")).otherwise(rendered)
