"""Clean, reconcile, profile and load a film catalog with PySpark."""

__version__ = "0.1.0"
