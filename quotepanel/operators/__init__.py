"""DataFrame -> DataFrame operators of the screener."""
