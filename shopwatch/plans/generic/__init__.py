"""The same operators applied to non-shop tables, with different keys, units and bounds."""
