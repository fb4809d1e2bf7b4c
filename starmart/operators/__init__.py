"""DataFrame operators that Spark lacks, or whose built-in equivalents run in a single task."""
