"""Output sinks: stored tables and HTTP receivers."""
