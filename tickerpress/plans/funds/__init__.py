"""The fund study: modelling daily price direction from sentiment and price features."""
