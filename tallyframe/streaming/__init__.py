"""The jobs as restartable Structured Streaming queries."""
