"""Column expressions: conversions, calendar keys, route keys and rates."""
