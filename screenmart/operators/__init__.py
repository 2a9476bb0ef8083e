"""Generic DataFrame operators: projections, filters, dedup, top-k, numbering, graphs."""
