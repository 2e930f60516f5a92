"""cartwheel: retail personalization and loyalty analytics on Apache Spark.

Every job is a DataFrame-to-DataFrame function over whole tables: typed loads,
PII governance, time-decayed shopper intent (batch and Structured Streaming),
marketing audiences, vector retrieval and recommendations, and the keyed offer
and session state tables. I/O stays at the edges and the scoring clock
(``as_of``) is always an argument.
"""

from datetime import datetime, timezone

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
"""Default scoring clock of the bundled jobs: 2026-12-01 00:00:00 UTC."""

__all__ = ["AS_OF"]
