"""Data I/O: input schemas, validation, landing files and output storage."""
