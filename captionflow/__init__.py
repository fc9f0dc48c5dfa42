"""captionflow: incremental analytics over news-channel caption transcripts on Spark.

Landed channel settings, upload listings, video metadata and caption tracks are turned into
bronze, silver and gold Parquet tables by DataFrame operators: new-upload selection per channel,
text cleaning, a per-video data contract, change detection against a ledger, topic-gated entity
mention counts, co-mention pairs, share of voice and ingestion health reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
