"""postwright: a Spark-native ingest and curation engine for streams of raw JSON posts.

Raw feed deliveries are cleaned, kept when they mention a tracked phrase,
landed per arrival minute, parsed with malformed lines set aside, filtered
by excluded keywords and upserted into a keyed store holding the latest
version of each post.  Every step is a DataFrame transformation, so the same
code serves batch tables and Structured Streaming queries.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
