"""campaign_lens: Spark analytics for performance-marketing conversion data.

Conversion events ("postbacks") from traffic sources are deduplicated into
current rows, rolled into a daily summary, priced from configured bids and
manual overrides, and turned into profit reports, period comparisons,
rankings, health alerts and cohort funnels.  Every operator is a lazy
``DataFrame -> DataFrame`` function; I/O lives in ``sources`` and ``plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
