"""vectorlake: Spark-native jobs for geospatial vector data (GeoJSON, WKT, WKB, GeoParquet)."""
