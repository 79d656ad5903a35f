"""Table builders, the whole-star build and the analytics over the star."""
