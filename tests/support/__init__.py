"""Synthetic data builders and simple, slow reference implementations that share no code with the library."""
