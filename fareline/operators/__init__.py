"""Relational building blocks: cleaning filters, zone lookups, deduplication,
aggregations, top-k and exact or approximate medians."""
