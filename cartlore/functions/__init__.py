"""Column expressions for item sets, text lines, thresholds and UTC calendar units."""
