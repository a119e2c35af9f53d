"""Credit-risk feature engineering, model training and score monitoring on Apache Spark."""

__version__ = "0.2.0"
