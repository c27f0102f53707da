"""Structured Streaming variants: observations merged as they arrive, visit checks kept current."""

from sitefold.streaming.obs_merge import ObsMergeStream

__all__ = ["ObsMergeStream"]
