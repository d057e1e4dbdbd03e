"""Clean, load and profile online marketplace data with PySpark."""

__version__ = "0.1.0"
