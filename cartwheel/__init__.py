"""cartwheel: e-commerce and fulfilment analytics on Spark DataFrames.

The package turns landed shop feeds (products with nested reviews, carts with
nested lines) and the shop's relational tables into validated tables, nested
document collections and answers to sales, customer, product, courier and
warehouse questions.  Every step is a DataFrame -> DataFrame function so that
Catalyst plans, prunes and distributes the work; I/O happens only in
``cartwheel.sources`` and ``cartwheel.sinks``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
