"""Machine learning models trained on the documents and gold tables."""
