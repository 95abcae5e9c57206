"""Column expressions shared by the operators: dates, ratios, sort keys, periods."""
