"""Sources and sinks for sales data: CSV extracts and layers, uploaded files and stored tables."""
