"""Train, score and inspect the weather and market models."""
