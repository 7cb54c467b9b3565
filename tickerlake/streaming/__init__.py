"""Structured Streaming jobs that keep bronze and the marts current as
landed snapshots or bronze rows arrive."""
