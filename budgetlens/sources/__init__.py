"""Readers, decoders and writers for the service-reliability tables."""
