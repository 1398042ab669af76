"""Validation, cleansing and audits of the raw deliveries."""
