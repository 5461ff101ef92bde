"""Training run analytics: learning curves, record scores, failures and cluster load."""
