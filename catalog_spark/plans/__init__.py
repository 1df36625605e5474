"""Multi-stage plans: discovery walks and whole catalogue runs."""
