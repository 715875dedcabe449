"""Models trained on sales data for valuation, imputation and anomaly scoring."""
