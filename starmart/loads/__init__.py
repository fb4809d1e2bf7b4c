"""Full and incremental warehouse load jobs."""
