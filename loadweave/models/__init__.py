"""Training and scoring for boosted trees, linear models and the graph convolutional network."""
