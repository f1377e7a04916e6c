"""Named queries: each is a function of (spark, root) returning a DataFrame."""
