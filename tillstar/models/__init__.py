"""The warehouse models: staging, measures, dimensions and facts."""
