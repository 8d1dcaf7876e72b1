"""DataFrame-to-DataFrame operators: cleaning, profiles, endpoints, catalogue,
density, recommendations, hotspots and fare models."""
