"""Readers and writers: landed exports, the serving store and message layouts."""
