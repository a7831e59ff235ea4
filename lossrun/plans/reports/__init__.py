"""Jobs that build the report's pages, slicers and time series."""
