"""Dense classifiers: forward and backward passes, persistence and data-parallel training."""
