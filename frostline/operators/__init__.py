"""DataFrame-to-DataFrame transformations. None of them modifies a source or an archive."""
