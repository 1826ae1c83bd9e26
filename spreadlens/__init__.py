"""spreadlens: measure and predict how far social posts spread, on Spark.

The library turns raw capture files of streamed statuses into deduplicated
post and interaction tables, builds the repost / quote / reply cascade graph,
scores posts for audience, engagement and depth of discussion, ranks them,
finds look-alikes of the best ones and trains models that predict the scores.

Every public function takes and returns Spark DataFrames (or writes tables)
so that it composes with ``DataFrame.transform`` and runs distributed.
"""

__all__ = ["settings"]
