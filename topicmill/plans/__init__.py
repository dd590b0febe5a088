"""End-to-end batch jobs that chain sources, operators and sinks."""
