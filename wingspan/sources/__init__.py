"""Readers for the service's raw inputs: tables, the request topic and the access log."""
