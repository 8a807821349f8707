"""User behaviour analytics: activity, retention, sessions, paths and identity resolution."""
