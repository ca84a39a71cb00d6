"""DataFrame transforms of the study, grouped by input."""
