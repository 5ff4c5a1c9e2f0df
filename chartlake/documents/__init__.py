"""Field paths, parsing and flattening for clinical documents."""
