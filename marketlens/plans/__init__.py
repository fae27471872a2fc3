"""Multi-step jobs that chain operators and write their results."""
