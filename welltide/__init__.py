"""welltide: monthly oil and gas well production analytics on Apache Spark.

The library lands official well-month declarations, keeps one formation and
resource type, deduplicates amended records, values volumes at monthly
benchmark prices and builds basin, operator-group and concession-area marts
with rankings, shares, exact calendar comparisons and year-to-date totals.
It also provides data-quality gates, snapshot comparison, a revision monitor
and concession geometry.  Every operator is a DataFrame -> DataFrame function.
"""

from welltide.config import Window, DEFAULT_WINDOW

__all__ = ["Window", "DEFAULT_WINDOW"]
