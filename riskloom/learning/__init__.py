"""Feature preprocessing, training and evaluation for binary classifiers."""
