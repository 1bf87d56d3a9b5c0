"""Jobs that build and maintain the warehouse, from landing files to gold tables."""
