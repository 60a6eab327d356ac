"""Amounts in free price texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerweave.functions.properties import whitespace_class


def price_amount(price: Column) -> Column:
    """The amount in a price text, or NULL for ranges, zero and anything else.

    Letters, currency signs and white space at both ends are ignored. The last ``.`` or ``,``
    starts the decimals, unless it is a comma before exactly three digits or occurs earlier too.
    """
    around = rf"[\p{{L}}\p{{Sc}}{whitespace_class()}]+"
    text = F.regexp_replace(price, rf"\A{around}|{around}\z", "")
    whole = F.regexp_replace(text, r"[.,][0-9]+\z", "")
    has_decimals = text.rlike(r"\A[0-9]+(,[0-9]+)*\.[0-9]+\z") | text.rlike(r"\A[0-9]+(\.[0-9]+)*,([0-9]{1,2}|[0-9]{4,})\z")
    number = F.when(has_decimals, F.concat(F.translate(whole, ".,", ""), F.lit("."), F.regexp_extract(text, r"([0-9]+)\z", 1))) \
        .when(text.rlike(r"\A[0-9]+([.,][0-9]+)*\z"), F.translate(text, ".,", ""))
    amount = number.try_cast("double")
    return F.when(amount > 0, amount)
