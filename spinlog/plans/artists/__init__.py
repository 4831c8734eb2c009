"""Parse raw artist credits and resolve them to artist identities."""
