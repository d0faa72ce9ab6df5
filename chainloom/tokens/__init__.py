"""Token analytics: balances, supply, activity, retention and concentration."""
