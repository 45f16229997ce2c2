"""DataFrame-to-DataFrame transformations, independent of table names and storage paths."""
