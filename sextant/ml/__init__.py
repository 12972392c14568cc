"""Model training on Spark: reproducible splits, naive Bayes, k-means, trees, regression, metrics."""
