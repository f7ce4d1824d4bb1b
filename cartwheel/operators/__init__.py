"""DataFrame -> DataFrame operators of the shop model."""
