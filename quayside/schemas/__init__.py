"""Schemas for every dataset the library reads or writes."""
