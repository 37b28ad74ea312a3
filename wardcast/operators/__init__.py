"""DataFrame -> DataFrame operators of the visit pipeline."""
