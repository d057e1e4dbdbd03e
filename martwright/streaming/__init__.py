"""Structured Streaming over drop folders of CSV files with a raw schema.

Every function returns a started query. By default it processes the available files and stops, which suits a
scheduled job; with an ``interval`` it keeps polling. Files must appear atomically, for example by being renamed into
the folder, and file names must not be reused.
"""
