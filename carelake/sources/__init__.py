"""Readers for the landed source tables and the FHIR search API."""
