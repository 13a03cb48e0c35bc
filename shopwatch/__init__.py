"""Event-time analytics for a web shop's feeds, on Spark tables and streams."""
