"""DataFrame -> DataFrame building blocks of the road-sensor jobs."""
