"""vitae: Spark-native analytics for career-profile update events.

People publish their whole profile (skills, job history, status) as events.
The package turns those events, in batch or as a stream, into per-person
snapshots, monthly and yearly reports (top skills and employers, nearest
peers, best people), search results, tenure figures and feed-quality
checks. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans, prunes and distributes it.
"""

__version__ = "0.1.0"
