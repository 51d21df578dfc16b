"""Models trained on the archive. All training and scoring runs on Spark."""
