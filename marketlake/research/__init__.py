"""Research on adjusted data. Functions take a derived `history` DataFrame or the `returns` panel built from it."""
