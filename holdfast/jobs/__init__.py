"""End-to-end jobs. Each reads sources or stored tables and replaces its own outputs in a warehouse."""
