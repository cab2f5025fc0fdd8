"""Jobs: each function takes a session and a data folder and returns its result DataFrame."""
