"""MLlib jobs: category indexing and one-hot encoding, feature assembly,
random-forest classification and boosted-tree regression with save/load."""
