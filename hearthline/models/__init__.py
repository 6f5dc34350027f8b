"""Price models: feature encoding, training, persistence and analysis."""
