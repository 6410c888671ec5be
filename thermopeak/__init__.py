"""PySpark jobs for windowed temperature maxima and related data processing."""

__version__ = "0.1.0"
