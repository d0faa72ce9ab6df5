"""Data sources and sinks: input tables, log files, nodes, the store and databases."""
