"""End-to-end recommendation plans and the jobs that run them over stored tables."""
