"""Jobs: each function takes a session and the folder holding the tables and
returns the lazy result of one report, reading only what it needs."""
