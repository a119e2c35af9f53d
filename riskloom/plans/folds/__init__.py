"""Cross-validation and holdout splits of the labelled cases."""
