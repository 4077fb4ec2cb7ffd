"""Input readers and result writers."""
