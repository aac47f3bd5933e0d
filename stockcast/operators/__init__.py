"""DataFrame -> DataFrame operators of the planning method."""
