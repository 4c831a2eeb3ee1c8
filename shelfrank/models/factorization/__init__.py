"""Matrix factorization: score each user-product pair by the dot product of their latent factor vectors."""
