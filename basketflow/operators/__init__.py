"""DataFrame-in, DataFrame-out operators of market-basket analytics."""
