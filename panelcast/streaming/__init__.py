"""Incremental case cleaning and panel maintenance with Structured Streaming."""
