"""Schemas and column expressions shared by the shop jobs."""
