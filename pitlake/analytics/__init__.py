"""Racing analytics reports computed from the star schema."""
