"""DataFrame-to-DataFrame steps: reshape, features, split, ordering, ROC and model."""
