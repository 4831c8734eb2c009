"""Reduce the storage cost of aging logs and export their latest state for serving."""
