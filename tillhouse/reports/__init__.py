"""Sales reports over the star schema."""
