"""Reading the raw marketplace tables with declared schemas."""
