"""Rating prediction models: additive models and more complex ones built on their baseline."""
