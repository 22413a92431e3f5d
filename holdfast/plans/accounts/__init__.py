"""Account attributes and monthly measures."""
