"""Short, common registry queries: listings, counts and rankings."""
