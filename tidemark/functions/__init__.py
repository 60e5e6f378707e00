"""Column functions and user-function registrations."""
