"""Order lifecycle: on-time payments, timeouts and out-of-sequence events."""
