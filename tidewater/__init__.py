"""tidewater: event-stream analytics on Apache Spark.

Operators are plain functions from DataFrame to DataFrame (usable with
``DataFrame.transform``); scalar helpers go from Column to Column.  Jobs over
market ticks, clickstreams, shop behaviour logs, student scores and text files
are assembled from them in ``tidewater.plans``; long-running stream jobs live in
``tidewater.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
