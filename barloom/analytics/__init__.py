"""Market, coin and pair analytics built on the raw tables and models."""
