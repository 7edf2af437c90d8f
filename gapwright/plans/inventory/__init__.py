"""Aircraft inventory jobs: ingestion, missing-value analysis, cleaning, feature engineering and regression."""
