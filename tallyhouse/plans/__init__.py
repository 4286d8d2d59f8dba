"""Plans that transform the source catalog into consolidated tables and the star schema."""
