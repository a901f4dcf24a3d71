"""DataFrame-to-DataFrame transformations. Writing outputs is left to the plans."""
