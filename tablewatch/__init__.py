"""tablewatch: track how warehouse tables change over time, on Spark.

Stage a statistics feed (or a live statistics view), keep an incrementally
updated current table, and maintain a type-2 history of every tracked change,
one batch at a time, as a single catch-up replay, or as a stream.
"""

from .spec import TABLE_STATS, Spec

__all__ = ["TABLE_STATS", "Spec"]
