"""DataFrame transformations shared by batch and streaming jobs."""
