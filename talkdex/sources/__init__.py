"""Data sources and sinks: tables, directories, the audio store and HTTP."""
