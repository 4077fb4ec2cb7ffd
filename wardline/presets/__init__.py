"""Clinical definitions for the heart-failure therapy study, passed to operators as arguments."""
