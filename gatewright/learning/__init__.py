"""Learn rules, thresholds and risk models from history. Later data is only scored, never used for training."""
