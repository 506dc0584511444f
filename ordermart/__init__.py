"""Turn EDIFACT purchase orders and flat order files into a sales star schema on Spark."""
