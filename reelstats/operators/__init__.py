"""DataFrame-to-DataFrame operators over the raw and canonical tables."""
