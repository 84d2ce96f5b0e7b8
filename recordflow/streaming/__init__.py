"""Structured Streaming: the profile stream handler, the API poller and the stream runner."""
