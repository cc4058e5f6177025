"""Feature preparation, the candidate classifiers and the saved severity model."""
