"""Dataset splitting, preprocessing, class balancing, training and scoring for churn models."""
