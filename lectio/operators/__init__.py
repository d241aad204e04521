"""DataFrame operators of the engine, grouped by area."""
