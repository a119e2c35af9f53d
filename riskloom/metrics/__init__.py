"""Model evaluation metrics.

Every metric takes a DataFrame with a prediction and a label column, optionally grouped by the
columns in ``by``. Rows without a label or without a finite prediction are ignored.
"""
