"""Alerts and reports for warehouse jobs, computed from run log events."""
