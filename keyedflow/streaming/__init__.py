"""Structured Streaming forms of the jobs: stateful processors, incremental runs and state lookups."""
