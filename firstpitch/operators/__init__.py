"""DataFrame -> DataFrame operators of the first-inning pipeline."""
