"""DataFrame-to-DataFrame transformations. They don't reference table names or publish output."""
