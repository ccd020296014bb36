"""Column expressions shared by the jobs: labels, schedules and CSV field rules."""
