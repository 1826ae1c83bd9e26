"""Model families, searches, scores and persistence on Spark ML."""
