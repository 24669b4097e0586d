"""Ad-click analytics on Apache Spark: extracts, reports, click models and their streaming counterparts."""

__version__ = "0.1.0"
