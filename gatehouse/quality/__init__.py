"""Reports on sales data quality and the impact of the quality gates. Reports never reject records."""
