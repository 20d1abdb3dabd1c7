"""Analytics over the family tables: bursts, cross-matches, follow-up, vectors, text mining."""
