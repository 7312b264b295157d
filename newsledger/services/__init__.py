"""Search services, and the bounded fan-out that calls them from the executors."""
