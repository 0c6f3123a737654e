"""Structured Streaming: keep exports current as fact files land."""

from voltaic.streaming.refresh import LandedFacts, refresh_batch, start_refresh

__all__ = ["LandedFacts", "refresh_batch", "start_refresh"]
