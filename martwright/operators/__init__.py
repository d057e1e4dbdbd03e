"""DataFrame operators that take column names as arguments and write only temporary data."""
