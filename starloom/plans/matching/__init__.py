"""Entity resolution for facilities, their operators and service names."""
