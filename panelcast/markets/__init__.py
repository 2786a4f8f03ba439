"""Market-level analytics: metro summaries, price indices and city segmentation."""
