"""Jobs that derive fact columns from a message feed containing only base attributes."""
