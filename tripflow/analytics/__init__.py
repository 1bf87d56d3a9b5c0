"""Trip analytics: reports on when, where and how far people travel."""
