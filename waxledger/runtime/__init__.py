"""What every job needs from its surroundings: a session, settings, files and scratch space."""
