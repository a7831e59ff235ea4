"""Jobs that load, stage, validate and repair a source extract, and build the fact table from it."""
