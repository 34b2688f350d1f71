"""Ready-made queries, each a function of a session and a folder of input tables."""
