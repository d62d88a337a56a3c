"""DataFrame -> DataFrame operators of the change-capture engine."""
