"""DataFrame-to-DataFrame transformations, independent of file locations."""
