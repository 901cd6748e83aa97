"""Writers: partitioned re-runnable tables and GeoJSON collection files."""
