"""Pattern mining and graph analysis of patterns and tokens."""
