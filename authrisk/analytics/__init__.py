"""DataFrame transformations for analysing traffic and the engine's decisions."""
