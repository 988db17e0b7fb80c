"""DataFrame operators: change application, lookups, steps, routing, monitoring, windows, replay jobs."""
