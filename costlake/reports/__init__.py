"""Reports over the line-item and daily cost tables."""
