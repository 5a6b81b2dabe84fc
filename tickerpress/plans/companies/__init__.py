"""Company studies: how news embeddings and sentiment relate to 4-hour and same-minute returns."""
