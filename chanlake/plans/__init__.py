"""Jobs: entry points over a folder of input tables, and multi-step plans that write tables."""
