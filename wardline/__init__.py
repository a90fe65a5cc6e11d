"""wardline: a Spark pipeline that turns two hospitals' billing extracts into
conformed, quality-flagged, change-tracked tables and charge reports."""

__version__ = "0.1.0"
