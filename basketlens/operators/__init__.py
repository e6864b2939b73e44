"""DataFrame -> DataFrame operators of the analytics library."""
