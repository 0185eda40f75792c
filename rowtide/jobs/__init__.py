"""End-to-end jobs. Each stores its results, reports and progress in one folder, and is safe to rerun."""
