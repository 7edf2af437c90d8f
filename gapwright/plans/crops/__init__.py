"""Jobs for soil and weather samples: parsing, classification, and evaluating the impact of imputation."""
