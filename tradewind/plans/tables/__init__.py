"""Setup, update, maintenance and audit jobs for the regional weather tables."""
