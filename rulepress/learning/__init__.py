"""Models trained with MLlib to flag suspicious or missing values in the rule data."""
