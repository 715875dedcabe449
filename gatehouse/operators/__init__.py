"""DataFrame transformations: data quality checks and the skew-resistant joins, sorts and statistics they use."""
