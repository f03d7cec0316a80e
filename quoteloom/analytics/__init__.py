"""Reports on prices, returns, tiers and the exchange rate."""
