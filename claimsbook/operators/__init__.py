"""DataFrame-to-DataFrame operators over the raw and cleaned tables."""
