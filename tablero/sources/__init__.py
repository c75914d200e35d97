"""Sources and sinks: landed sheet tables, exported sheet grids, published tables."""
