"""DataFrame-to-DataFrame operators grouped by workload."""
