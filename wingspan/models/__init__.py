"""Model training, publishing and scoring on Spark ML."""
