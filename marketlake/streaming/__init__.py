"""Streaming and incremental maintenance of staged orders and the fact."""
