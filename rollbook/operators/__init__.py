"""Generic DataFrame operators that Spark lacks, and skew-tolerant versions of built-in ones."""
