"""Item view and purchase analytics: the hot item ranking and the queries derived from it."""
