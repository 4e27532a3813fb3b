"""Build admission-level features from hospital records and train mortality models on them."""
