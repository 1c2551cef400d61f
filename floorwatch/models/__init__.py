"""Training, inference and persistence for scalers, isolation forests and PCA."""
