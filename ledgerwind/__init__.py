"""Payment routing and storm modelling on Apache Spark."""

__version__ = "0.1.0"
