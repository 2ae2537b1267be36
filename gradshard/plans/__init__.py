"""Training plans (the round loops) and the end-to-end jobs built on them."""
