"""DataFrame transformations for building and describing cohorts."""
