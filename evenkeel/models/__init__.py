"""Models trained on account history: order refusals, buy limits, portfolios and silent failures."""
