"""Sales load steps and the pipelines that run them against a persisted mart."""
