"""Pool and exchange analytics: prices, fees, trading patterns and traders."""
