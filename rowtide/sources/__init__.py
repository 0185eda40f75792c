"""Data sources: capture tables, raw log files, configuration files and relational databases."""
