"""The organization panel, its features and its targets."""
