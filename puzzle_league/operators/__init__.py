"""DataFrame-to-DataFrame operators of the league pipeline."""
