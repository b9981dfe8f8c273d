"""Readers and writers: tables, SubRip text, media listings, PCM audio, index tables, deck packages."""
