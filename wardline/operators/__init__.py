"""DataFrame-to-DataFrame operators: conforming, data quality, change tracking, linkage."""
