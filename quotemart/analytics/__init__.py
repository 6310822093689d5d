"""Market analytics over staged quotes."""
