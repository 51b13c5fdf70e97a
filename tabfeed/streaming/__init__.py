"""Checkpointed streaming sinks and the runner that starts, drains and stops queries."""
