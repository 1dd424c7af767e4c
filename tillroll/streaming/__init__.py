"""Streaming and incremental jobs: state kept in Spark's state store or in keyed tables."""
