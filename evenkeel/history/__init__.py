"""Reports over the cleaned trade history: positions, drift, activity, value and fills."""
