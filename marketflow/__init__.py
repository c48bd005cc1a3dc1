"""marketflow: Spark jobs for periodic market-snapshot feeds.

The library fetches paged JSON, lands the raw pages as bronze envelopes,
flattens and types them into stage rows, merges them idempotently into a
day-partitioned snapshot history (silver) and publishes daily and
latest-per-asset marts (gold).  Every step is a DataFrame transform or a
Spark write, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas", "session"]
