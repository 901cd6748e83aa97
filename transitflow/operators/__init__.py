"""DataFrame -> DataFrame transformations, checks and reports."""
