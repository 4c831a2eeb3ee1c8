"""The two trained recommendation models and the rules that combine them with the best sellers."""
