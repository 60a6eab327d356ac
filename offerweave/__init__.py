"""offerweave: a PySpark engine for loading, checking and merging web product offers.

The package turns JSON-lines corpora of product offers into typed tables, assigns
stable surrogate keys, reports malformed and repeated records, and merges the
conflicting attribute values of each product cluster into an uncertain table
with a probability dictionary. Every job is a DataFrame plan; no rows are
collected on the driver.
"""

from offerweave.schemas import OFFER_PROPERTIES, PROPERTY_COLUMNS, MERGE_PREFIXES

__all__ = ["OFFER_PROPERTIES", "PROPERTY_COLUMNS", "MERGE_PREFIXES"]
