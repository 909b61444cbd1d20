"""Portfolio analytics over the monthly loan fact table."""
