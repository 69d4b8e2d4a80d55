"""Retail business logic as DataFrame transformations, composed by :class:`snapshot.Snapshot`."""
