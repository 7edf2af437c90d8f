"""Jobs for scheduled flights: file ingestion, feature engineering, exploration and elapsed-time imputation."""
