"""DataFrame -> DataFrame building blocks of the trend jobs."""
