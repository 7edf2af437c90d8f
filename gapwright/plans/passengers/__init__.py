"""Ship passenger jobs: methods for handling missing ages, from listwise deletion to multiple imputation."""
