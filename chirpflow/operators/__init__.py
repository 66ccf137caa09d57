"""DataFrame -> DataFrame building blocks of the preparation, training and evaluation jobs."""
