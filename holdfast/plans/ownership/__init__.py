"""Account ownership queries."""
