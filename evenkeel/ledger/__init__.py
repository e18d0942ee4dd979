"""Trade log storage, run analysis, and the gate that prevents duplicate rebalancing runs."""
