"""Patient-level views of the gold tables."""
