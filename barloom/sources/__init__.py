"""Data sources and sinks: landed vendor responses and the warehouse."""
