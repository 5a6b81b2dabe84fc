"""Incrementally updated tables that rewrite only the partitions affected by each batch."""
