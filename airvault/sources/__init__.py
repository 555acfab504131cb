"""Readers: the input tables, the registry and directory feeds, landed history
responses, the archive's object listing, the archive itself and the manifest."""
