"""Sources: reading landed objects, the event store and the side tables."""
