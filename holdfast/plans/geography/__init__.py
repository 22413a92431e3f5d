"""Sites, addresses and the distances between them."""
