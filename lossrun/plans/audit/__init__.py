"""Jobs that validate and document the data before release."""
