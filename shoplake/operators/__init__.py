"""DataFrame-to-DataFrame transformations of shop events."""
