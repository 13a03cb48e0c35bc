"""Structured Streaming runtime for the operators, with watermarks, checkpoint recovery and side outputs."""
