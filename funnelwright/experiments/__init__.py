"""Effect estimates for QuickStart and the trial campaign, neither of which was randomised."""
