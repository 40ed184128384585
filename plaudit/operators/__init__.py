"""DataFrame transformations: each takes DataFrames and returns one, passing unused columns through."""
