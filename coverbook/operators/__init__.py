"""DataFrame operators that Spark lacks, designed to avoid task skew on hot keys."""
