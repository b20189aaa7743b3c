"""DataFrame-to-DataFrame operators: shaping, nesting, checks and lookups."""
