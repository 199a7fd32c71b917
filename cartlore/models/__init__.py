"""Models that complement the rules: latent factors, item vectors, segments and offer acceptance."""
