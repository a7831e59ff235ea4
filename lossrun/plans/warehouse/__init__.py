"""Warehouse jobs that publish the star schema, merge incremental loads and run full refreshes."""
