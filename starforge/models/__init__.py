"""Table builders for the music star, the session lookup tables and the football star."""
