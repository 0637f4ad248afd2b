"""shopflow: a real-time shop warehouse on Spark DataFrames and Structured Streaming.

Raw app logs and database change envelopes are split, routed, deduplicated,
joined and enriched into daily-actives and wide-order tables; dashboard and
search queries run on those tables, and a keyed document collection takes
put, create, update and delete requests. Every operator is a DataFrame to
DataFrame function shared by batch and streaming jobs.
"""

__version__ = "0.1.0"
