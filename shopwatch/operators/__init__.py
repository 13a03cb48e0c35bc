"""Feed-agnostic DataFrame-to-DataFrame operators."""
