"""DataFrame -> DataFrame building blocks for panel analytics."""
