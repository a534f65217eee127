"""Model training on the published surveys."""
