"""Jobs that orchestrate sources, operators and sinks. Paths are passed in as arguments."""
