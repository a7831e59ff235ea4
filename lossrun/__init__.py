"""Insurance claims analytics on PySpark: from a dirty extract to a star schema and its reports."""

__version__ = "0.1.0"
