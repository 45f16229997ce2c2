"""Building blocks that know nothing of prices: saved intermediates, skew-safe joins and bounded summaries."""
