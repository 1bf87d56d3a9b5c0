"""Models trained on trip data. Each is fitted from aggregates, for all regions at once."""
