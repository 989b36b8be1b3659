"""DataFrame-to-DataFrame operators, grouped by the part of the message path they serve."""
