"""Readers and writers for landing files, uploads, exports and namespace tables."""
