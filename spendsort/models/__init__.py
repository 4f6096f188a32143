"""Document classifiers and linear regression."""
