"""Parse, validate, store and version account owners' target weight sheets."""
