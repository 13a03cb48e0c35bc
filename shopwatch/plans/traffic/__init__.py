"""Web traffic analytics: top URL rankings, client IP activity and navigation paths."""
