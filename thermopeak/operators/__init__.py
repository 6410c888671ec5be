"""``DataFrame -> DataFrame`` transforms that do not read input tables or write output tables."""
