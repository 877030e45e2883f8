"""DataFrame transformations, parameterized by column names and limits."""
