"""DataFrame transformations and model training operators shared by batch and streaming jobs."""
